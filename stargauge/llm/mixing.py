"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that give every source its target word count, the mix uses those closest
in relative entropy to a uniform rate. They have the form
``min(max_rate, scale * exp(tilt * size))`` with one tilt per source, and the tilts are found by
minimising the convex dual with Newton's method. An upsampled source therefore repeats its long
documents most, and a downsampled source drops them first.

Documents with the same source and size form a *cell* and share a rate, so the solver reads only
per-cell counts. Sources are never collected to the driver, as there may be one per web domain.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.kernels.rounding import round_cells
from stargauge.llm.text import WORD, count_matches, sanitized_text
from stargauge.llm.text_joins import lookup_for_texts
from stargauge.operators.joins import Lookup, lookup
from stargauge.operators.ordering import sum_preceding_rows, with_global_position
from stargauge.session import create_local_df
from stargauge.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    eager_shuffle_cleanup,
)

Weights = Mapping[str | None, float] | Sequence[float]

MAX_NEWTON_STEPS = 60
# Relative tolerance between a source's expected word count and its target.
TOLERANCE = 1e-5
# Round rates to this many decimals so that floating-point summation order cannot affect sampling.
RATE_DECIMALS = 6
# Cells with more documents than this are split into hash buckets, each ranked in its own task.
HASH_BUCKET_SIZE = 512

_BYTES_PER_SOURCE = 128
_ROUNDED_CELLS_SCHEMA = """source string, size bigint, n bigint, source_size bigint, target double,
    rate double, total bigint"""


def plan_mix(
    docs: DataFrame, weights: Weights, scale: float = 1.0, max_rate: int = 2
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, rate, copies, row_key`` per row.

    Sizes are word counts. A budget of ``scale`` times the corpus size is split across sources by
    ``weights``: a mapping, where missing sources have weight 0, or a sequence cycled over the
    sources in code point order. Each ``target`` is capped at ``max_rate`` times its source's size,
    and the excess is redistributed to the other sources. A document's ``copies`` is its ``rate``
    rounded up or down. A source's sampled word count (the sum of ``taken``) usually misses the
    target by less than its shortest document, and at worst by half its longest.

    Null texts have size 0, and documents of size 0 get no copies. A null source is treated as a
    separate source and sorts last. Duplicate rows count as separate documents, and ties are broken
    by a hash of id, source and text, so reruns are deterministic. Texts are counted in full and
    never shuffled. Other columns are ignored, and empty input yields empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_sizes = materialize(docs.select("doc_id", *_cell_columns(), _row_key()))
        cells = materialize(
            doc_sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
        )
        sources = _weigh(
            cells.groupBy("source").agg(
                F.expr("sum(n * size)").alias("source_size"),
                F.expr("sum(n * pow(size, 2))").alias("squares"),
            ),
            weights,
        )
        sources = _solve_tilts(
            cells, _with_targets(sources, scale, max_rate), scale, max_rate
        )
        rate = F.round(_rate(scale, max_rate), RATE_DECIMALS).alias("rate")
        cell_rates = lookup(cells, sources, "source", "inner", null_safe=True).select(
            *cells.columns, "source_size", "target", rate
        )
        cells = materialize(
            cell_rates.groupBy("source").applyInArrow(
                round_cells, _ROUNDED_CELLS_SCHEMA
            )
        )
    copies = _allocate_copies(doc_sizes, cells)
    return copies.withColumn("taken", F.col("copies") * F.col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "rate",
        "copies",
        "row_key",
    )


def mix(
    docs: DataFrame, weights: Weights, scale: float = 1.0, max_rate: int = 2
) -> DataFrame:
    """Resample ``docs`` to the copy counts from :func:`plan_mix`, preserving all columns.

    The plan is reduced to one rule per cell. The rule count scales with sources and sizes rather
    than documents, so the rules can usually be broadcast, which avoids shuffling the texts.
    """
    plan = plan_mix(docs, weights, scale, max_rate)
    rules, metrics = materialize_with_metrics(
        _cell_rules(plan), further=F.max("further")
    )
    cell = F.struct(*_cell_columns()).alias("cell")
    keyed = docs.select(F.struct("*").alias("row"), cell, _row_key())
    rows = lookup_for_texts(keyed, rules, "cell", "inner")
    copies = rows.selectExpr("row", "each + int(row_key < cutoff) AS n")
    if metrics["further"]:
        remaining_counts = F.explode(
            F.sequence("further", F.lit(1), F.lit(-HASH_BUCKET_SIZE))
        ).alias("n")
        cutoff_rows = rows.where("row_key = cutoff AND further > 0").dropDuplicates(
            ["row_key"]
        )
        extra_copies = cutoff_rows.select("row", remaining_counts)
        copies = copies.union(
            extra_copies.repartition("n").select(
                "row", F.least("n", F.lit(HASH_BUCKET_SIZE))
            )
        )
    copy_generator = F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))
    return copies.select("row", copy_generator).select("row.*")


def _weigh(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = lookup(sources, weights_df, "source", null_safe=True).fillna(
            {"weight": 0.0}
        )
    else:
        weight_index = (F.col("position") % len(weights)).cast("int")
        ordered = with_global_position(
            materialize(sources), [F.asc_nulls_last("source")]
        )
        weighted = ordered.withColumn(
            "weight", F.lit([*map(float, weights)])[weight_index]
        )
    return materialize(weighted.select(*sources.columns, "weight"))


def _with_targets(sources: DataFrame, scale: float, max_rate: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, so uncapped sources absorb the excess."""
    limit = F.col("source_size") * float(max_rate)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = limit <= level * weight
        remaining_budget = F.sum(
            F.col("source_size") * scale - F.when(is_capped, limit).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(limit, level * weight))
        level = next_level


def _solve_tilts(
    cells: DataFrame, sources: DataFrame, scale: float, max_rate: int
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method with a bisection fallback.

    The dual's gradient is the ``expected`` word count minus the target. Its Hessian is diagonal.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    size = F.col("size")
    # At this tilt, even a one-word document is sampled at max_rate.
    max_tilt = F.lit(max(math.log(max_rate / scale), 0.0))
    log_ratio = F.log(F.try_divide(target, F.col("source_size") * scale))
    initial_tilt = (
        F.when(target == 0, -math.inf)
        .when(target >= F.col("source_size") * max_rate, max_tilt)
        .otherwise(log_ratio * F.col("source_size") / F.col("squares"))
    )
    initial_state = {
        "tilt": initial_tilt,
        "low": F.least(log_ratio, F.lit(0.0)),
        "high": max_tilt,
    }
    state, metrics = materialize_with_metrics(
        sources.withColumns(initial_state).select(
            "source", "source_size", "target", *initial_state
        ),
        n=F.count("*"),
    )
    join_strategy = Lookup.choose(
        cells.select("source"), metrics["n"] * _BYTES_PER_SOURCE, null_safe=True
    )

    rate = _rate(scale, max_rate)
    expected = F.col("n") * size * rate
    gradient = F.col("expected") - target
    is_unconverged = F.abs(gradient) > TOLERANCE * target
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, F.col("curvature"))
    next_tilt = F.when(~is_unconverged, tilt).when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    )
    updates = {"tilt": next_tilt.otherwise((low + high) / 2), "low": low, "high": high}
    for _ in range(MAX_NEWTON_STEPS):
        source_totals = (
            join_strategy.join(cells, state, "inner")
            .groupBy("source", "source_size", "target", *initial_state)
            .agg(
                F.sum(expected).alias("expected"),
                F.sum(F.when(rate < max_rate, expected * size)).alias("curvature"),
            )
        )
        next_state, metrics = materialize_with_metrics(
            source_totals.withColumns(updates), open=F.count_if(is_unconverged)
        )
        release(state)
        state = next_state
        if not metrics["open"]:
            return state
    raise ArithmeticError(f"{metrics['open']} sources did not reach their targets")


def _rate(scale: float, max_rate: int) -> Column:
    tilted_rate = F.least(
        scale * F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_rate))
    )
    return F.when(F.col("size") > 0, tilted_rate).otherwise(0.0)


def _allocate_copies(doc_sizes: DataFrame, cells: DataFrame) -> DataFrame:
    """Distribute each cell's ``total`` copies evenly over its ``n`` documents, lowest hash first.

    Documents are ranked within hash-range buckets (the ``lot`` column). In a large cell, both the
    bucket size and the bucket count grow no faster than sqrt(n).
    """
    n = F.col("n")
    total = F.col("total")
    cell_keys = ["source", "size"]
    n_buckets = F.ceil(F.least(n / HASH_BUCKET_SIZE, F.sqrt(n)))
    bucket = F.floor((F.col("row_key") / 2.0**64 + 0.5) * n_buckets)
    docs = lookup(doc_sizes, cells, cell_keys, "inner", null_safe=True).withColumn(
        "lot", bucket
    )
    bucket_offsets = materialize(
        docs.where(n_buckets > 1)
        .groupBy(*cell_keys, "lot")
        .count()
        .select(
            *cell_keys,
            "lot",
            sum_preceding_rows(F.col("count"), cell_keys, ["lot"]).alias("start"),
        )
    )
    bucket_window = Window.partitionBy(*cell_keys, "lot").orderBy("row_key")
    rank = F.zeroifnull("start") + F.row_number().over(bucket_window)
    ranked = lookup(docs, bucket_offsets, [*cell_keys, "lot"], null_safe=True)
    return ranked.withColumn("copies", F.call_function("div", total + n - rank, n))


def _cell_rules(plan: DataFrame) -> DataFrame:
    """Build one rule per ``cell``: rows get ``each`` copies, plus one if below the ``cutoff`` key.

    Duplicate rows share a key, and the plan may round up only some of those at the cutoff.
    ``further`` counts these extra copies, which are all generated from one of the duplicates.
    """
    base_copies = F.min("copies")
    cutoff = F.col("row_key").alias("cutoff")
    extra_copies = (F.sum("copies") - base_copies * F.count("*")).alias("further")
    return (
        plan.groupBy("source", "size", "row_key")
        .agg(base_copies.alias("each"), extra_copies)
        .groupBy("source", "size")
        .agg(F.min(F.struct("each", cutoff, "further")).alias("rule"))
        .select(F.struct("source", "size").alias("cell"), "rule.*")
    )


def _cell_columns() -> tuple[Column, Column]:
    source = F.col("source").cast("string").alias("source")
    return source, count_matches(sanitized_text(), WORD).alias("size")


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.col("source").cast("string"), sanitized_text()).alias(
        "row_key"
    )
