"""Per-group concordant pair counts for two columns, computed without a self-join.

The first column is dense-ranked. Any two different ranks share a binary prefix and then differ in
one bit, where the smaller has a 0. For each bit, rows with the same prefix therefore split into a
low and a high half, and every pair appears as a low row and a high row exactly once. Concordant
pairs are then given by a running count of the low rows, ordered by the second column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup
from stargauge.operators.ordering import sum_preceding_rows, with_global_position
from stargauge.operators.skew import Salt
from stargauge.sources.scratch import materialize_with_metrics
from stargauge.sources.sizing import compute_task_count

SCORE_BUCKET_WIDTH = 0.01
COUNTED_ROWS_PER_TASK = 250_000


def count_concordance(
    df: DataFrame,
    group_col: str,
    label_col: str,
    score_col: str,
    bucket_width: float = SCORE_BUCKET_WIDTH,
) -> DataFrame:
    """Return ``n_pairs``, ``n_agree`` and ``n_tied`` per group, over pairs with different labels.

    Groups with no such pairs are omitted. A pair is concordant if the row with the higher label has
    the higher score, and tied if the scores are equal. Hot groups are split into narrow score
    buckets. Running counts are computed within each bucket and then across bucket totals, so no
    single task processes a whole hot group.
    """
    df, row_metrics = materialize_with_metrics(
        df.select(group_col, label_col, score_col), n=F.count("*")
    )
    label_ranks, rank_metrics = materialize_with_metrics(
        with_global_position(df.select(label_col).distinct(), [label_col]),
        greatest=F.max("position"),
    )
    bits = list(range(max((rank_metrics["greatest"] or 0).bit_length(), 1)))
    ranked = lookup(df, label_ranks, label_col)
    # Rows are exploded per bit after the shuffle, so the shuffle size understates the work.
    n_tasks = compute_task_count(
        df.sparkSession, row_metrics["n"] * len(bits), COUNTED_ROWS_PER_TASK
    )
    if salt := Salt.for_hot_keys(df.select(group_col)):
        bucket = F.when(
            salt.pieces > 1, F.floor(F.col(score_col) / bucket_width)
        ).otherwise(0)
        bucketed = ranked.withColumn("bucket", bucket).repartition(
            n_tasks, group_col, "bucket"
        )
    else:
        bucketed = ranked.repartition(n_tasks, group_col).withColumn("bucket", F.lit(0))

    is_high = F.getbit("position", "bit")
    prefix_keys = [group_col, "bit", "leading_bits"]
    by_score = (
        bucketed.withColumn("bit", F.explode(F.lit(bits)))
        .withColumn("leading_bits", F.expr("shiftright(position, bit + 1)"))
        .groupBy(*prefix_keys, "bucket", score_col)
        .agg(F.sum(1 - is_high).alias("low"), F.sum(is_high).alias("high"))
        .withColumns({"n_agree": F.lit(0), "n_tied": F.col("low") * F.col("high")})
    )
    by_bucket = _merge_ordered_counts(by_score, [*prefix_keys, "bucket"], score_col)
    return (
        _merge_ordered_counts(by_bucket, prefix_keys, "bucket")
        .groupBy(group_col)
        .agg(
            F.sum(F.col("low") * F.col("high")).alias("n_pairs"),
            F.sum("n_agree").alias("n_agree"),
            F.sum("n_tied").alias("n_tied"),
        )
        .where(F.col("n_pairs") > 0)
    )


def _merge_ordered_counts(
    counts: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Sum the counts per group, counting each high row as concordant with preceding low rows."""
    preceding_low = sum_preceding_rows(F.col("low"), group_cols, [order_col])
    return (
        counts.withColumn("n_agree", F.col("n_agree") + F.col("high") * preceding_low)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("low", "high", "n_agree", "n_tied"))
        )
    )
