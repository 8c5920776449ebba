"""Audit how many documents each filter removes, for every ordering of a small set of filters.

Each document gets a pass bitmask (``word``) in which bit ``s`` is set if it passes all filters in
subset ``s``. A positional popcount over the bitmasks gives the pass counts for all 32 subsets of
five filters in a single scan of the texts. All metrics for all orderings derive from those counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.kernels.popcount import WORD_BITS, count_by_group
from stargauge.operators.joins import lookup, union_all
from stargauge.sources.scratch import materialize, release, eager_shuffle_cleanup

MAX_FILTERS = 5
MAX_LABELS = 63


@dataclass(frozen=True, eq=False)
class DuplicateFilter:
    """Rejects a row if another row with a smaller ``doc_id`` has the same ``key``."""

    key: Column


Filters = Mapping[str, Column | DuplicateFilter]


def audit_filters(
    docs: DataFrame,
    filters: Filters,
    group_col: str = "lang",
    labels: Mapping[str, DataFrame] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per group (``part``), ``filter_order`` and ``step``, including zero counts.

    ``filters`` holds up to five rejection conditions, and ``labels`` maps each label to a DataFrame
    of the ``doc_id`` values that have it. Each output row counts the group's documents that are:

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: rejected by the step's ``filter``, but already removed by an earlier step;
    - ``unique_fails``: rejected by that filter only;
    - ``<label>_lost``: removed by the step and tagged with the label;
    - ``shapley``: removed by that filter, summed over all orderings. Dividing by the number of
      orderings gives the filter's Shapley value, its average marginal contribution to removals.

    A null condition passes, and a null group becomes the empty string. Duplicate rows are counted
    separately, but duplicate labels only once. :class:`DuplicateFilter` does not match rows that
    share a ``doc_id``, or rows with a null id or key. Texts are evaluated in full and never
    shuffled. Extra columns are ignored, and empty input produces empty output.
    """
    pass_counts = count_subset_survivors(docs, filters, group_col, labels)
    orders = F.lit([list(order) for order in permutations(range(len(filters)))])
    steps = pass_counts.withColumn("order", F.explode(orders)).select(
        "*", F.posexplode("order")
    )
    filter_bit = F.expr("shiftleft(1, col)")
    full_mask = F.lit(2 ** len(filters) - 1)
    prior_mask = F.expr(
        "aggregate(slice(order, 1, pos), 0, (subset, it) -> subset + shiftleft(1, it))"
    )
    names = F.lit(list(filters))
    counts = F.col("survivors")

    def count_removed(subset: Column, counts: Column = counts) -> Column:
        return counts[subset] - counts[subset + filter_bit]

    return steps.select(
        "part",
        F.array_join(F.transform("order", lambda i: names[i]), separator).alias(
            "filter_order"
        ),
        (F.col("pos") + 1).alias("step"),
        counts[prior_mask + filter_bit].alias("kept"),
        count_removed(prior_mask).alias("removed"),
        (count_removed(F.lit(0)) - count_removed(prior_mask)).alias("redundant"),
        count_removed(full_mask - filter_bit).alias("unique_fails"),
        *(
            count_removed(prior_mask, F.col("labelled")[i]).alias(f"{label}_lost")
            for i, label in enumerate(labels or {})
        ),
        F.sum(count_removed(prior_mask))
        .over(Window.partitionBy("part", "col"))
        .alias("shapley"),
        names[F.col("col")].alias("filter"),
    )


def count_subset_survivors(
    docs: DataFrame,
    filters: Filters,
    group_col: str = "lang",
    labels: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return materialized ``part, survivors, labelled``. See :func:`audit_filters` for arguments.

    ``survivors[s]`` counts the rows that pass every filter ``i`` whose bit is set in ``s``.
    ``labelled`` holds one such array per label.
    """
    labels = labels or {}
    if not 0 < len(filters) <= MAX_FILTERS or len(labels) > MAX_LABELS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters and up to {MAX_LABELS} labels"
        )

    def sum_counts(weight: Column) -> Column:
        terms = (
            F.col("counts")[subset] * weight for subset in range(2 ** len(filters))
        )
        return F.array(*map(F.sum, terms))

    with eager_shuffle_cleanup(docs.sparkSession):
        filter_inputs = materialize(
            docs.select(
                "doc_id",
                F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part"),
                *(
                    _filter_input_column(rule).alias(f"f{i}")
                    for i, rule in enumerate(filters.values())
                ),
            )
        )
        bitmasks = _with_label_mask(
            _build_pass_bitmasks(filter_inputs, filters), labels, filter_inputs
        )
        label_counts = (
            sum_counts(F.getbit("marks", F.lit(i))) for i in range(len(labels))
        )
        pass_counts = materialize(
            bitmasks.mapInArrow(
                count_by_group, "part string, marks bigint, counts array<bigint>"
            )
            .groupBy("part")
            .agg(
                sum_counts(F.lit(1)).alias("survivors"),
                F.array(*label_counts).cast("array<array<bigint>>").alias("labelled"),
            )
        )
        release(filter_inputs)
    return pass_counts


def _filter_input_column(rule: Column | DuplicateFilter) -> Column:
    """Return the rejection condition, or the key digest for a :class:`DuplicateFilter`."""
    is_duplicate_filter = isinstance(rule, DuplicateFilter)
    return (
        F.unhex(F.sha2(rule.key.cast("string"), 256)) if is_duplicate_filter else rule
    )


def _build_pass_bitmasks(filter_inputs: DataFrame, filters: Filters) -> DataFrame:
    """Return ``doc_id, part, word``. Failing a filter clears the bits of subsets containing it."""
    df, masks = filter_inputs, []
    for i, rule in enumerate(filters.values()):
        filter_col, min_id_col = f"f{i}", f"first{i}"
        is_rejected = F.col(filter_col)
        if isinstance(rule, DuplicateFilter):
            id_bounds = F.min("doc_id").alias(min_id_col), F.max("doc_id").alias("last")
            duplicates = (
                filter_inputs.groupBy(filter_col)
                .agg(*id_bounds)
                .where(F.col(min_id_col) < F.col("last"))
            )
            df = lookup(
                df,
                materialize(duplicates.drop("last")),
                filter_col,
                origin=filter_inputs,
            )
            is_rejected = F.col("doc_id") > F.col(min_id_col)
        fail_mask = sum(
            1 << subset for subset in range(WORD_BITS) if not subset >> i & 1
        )
        masks.append(F.when(is_rejected, fail_mask).otherwise(2**WORD_BITS - 1))
    return df.select(
        "doc_id", "part", reduce(lambda a, b: a.bitwiseAND(b), masks).alias("word")
    )


def _with_label_mask(
    bitmasks: DataFrame, labels: Mapping[str, DataFrame], origin: DataFrame
) -> DataFrame:
    """Return ``part, marks, word``, where ``marks`` is a bitmask of the row's labels."""
    if not labels:
        return bitmasks.select("part", F.lit(0).cast("long").alias("marks"), "word")
    label_bits = union_all(
        ids.select("doc_id", F.lit(1 << i).cast("long").alias("bit"))
        for i, ids in enumerate(labels.values())
    )
    # Materialize first: Spark 4.1 may group the sides of a union separately if both were shuffled.
    label_bits = materialize(label_bits)
    label_masks = materialize(
        label_bits.groupBy("doc_id").agg(F.bit_or("bit").alias("marks"))
    )
    labelled = lookup(bitmasks, label_masks, "doc_id", origin=origin)
    return labelled.select("part", F.coalesce("marks", F.lit(0)).alias("marks"), "word")
