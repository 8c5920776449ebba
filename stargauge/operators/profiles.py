"""Summary statistics and data quality checks for a ratings table.

Where possible, ratings are aggregated by item before joining to the catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.dates import utc_date
from stargauge.functions.numeric import is_finite
from stargauge.functions.text import genre_labels
from stargauge.operators.histograms import build_fixed_bin_histogram
from stargauge.operators.joins import lookup, stack
from stargauge.sources.schemas import PAIR, RATING_COLUMNS
from stargauge.sources.scratch import materialize

RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]
ACTIVITY_BREAKS = {"start": 0, "stop": 250, "step": 5}
# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def count_by(ratings: DataFrame, key: str) -> DataFrame:
    """Return the row count ``n`` for each value of ``key``."""
    return ratings.groupBy(key).agg(F.count("*").alias("n"))


def compute_item_profile(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and ``mean_rating`` for each item."""
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    )


def activity_histogram(user_counts: DataFrame) -> DataFrame:
    """Bin users by their rating count ``n``, in steps of five up to 250."""
    return build_fixed_bin_histogram(user_counts.select("n"), **ACTIVITY_BREAKS)


def count_support_by_key(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Count ratings per item, user and genre string, returning ``subject, label, n``."""
    item_counts_df = count_by(ratings, "item_id")
    by_genres = item_counts_df.join(genres, "item_id", "left").groupBy("genres")
    counts = {
        "item": item_counts_df,
        "user": count_by(ratings, "user_id"),
        "genres": by_genres.agg(F.sum("n").alias("n")),
    }
    labelled_counts = {
        subject: df.select(df[0].cast("string").alias("label"), "n")
        for subject, df in counts.items()
    }
    return stack(labelled_counts, "subject")


def summarize_ratings(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Return one row of exact counts, the global mean ``mu`` and the mean baseline's ``rmse``."""
    rating_stats_df = ratings.agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mu"),
        F.stddev_pop("rating").alias("rmse"),
    )
    items_df = ratings.select("item_id").distinct().join(genres, "item_id", "left")
    item_stats_df = items_df.agg(
        F.struct(
            F.count("*").alias("n"),
            count_distinct_with_null("genres").alias("n_genres"),
        )
    )
    user_stats_df = count_by(ratings.select(*PAIR).distinct(), "user_id").agg(
        F.struct(F.count("*").alias("n"), _total("n").alias("n_pairs"))
    )
    return rating_stats_df.withColumns(
        {"items": item_stats_df.scalar(), "users": user_stats_df.scalar()}
    ).select(
        "n_ratings",
        F.col("users.n").alias("n_users"),
        F.col("items.n").alias("n_items"),
        "items.n_genres",
        "users.n_pairs",
        "mu",
        "rmse",
    )


def count_distinct_with_null(column: str) -> Column:
    """Return an aggregate that counts distinct values, treating null as one value."""
    return F.count_distinct(column) + (F.count(column) < F.count("*")).cast("long")


def count_quality_issues(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count rows per data quality issue that would distort a split or fit: ``fault, n, share``."""
    rating = F.col("rating")
    row_count = F.col("copies")
    issue_conditions = {
        "null_rating": rating.isNull(),
        "not_finite": ~is_finite("rating"),
        "off_scale": is_finite("rating") & ~rating.isin(RATING_SCALE),
        "null_time": F.col("rated_at").isNull(),
    }
    issue_counts = {
        name: F.sum(F.when(condition, row_count))
        for name, condition in issue_conditions.items()
    }
    issue_counts["repeated_row"] = F.sum(row_count - 1)
    issue_counts["repeated_pair"] = F.sum(row_count) - F.count_distinct("user_id")
    item_issues_df = (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("item_id")
        .agg(
            F.sum(row_count).alias("n_rows"),
            *(n.alias(name) for name, n in issue_counts.items())
        )
    )
    catalogue_items_df = catalogue.select("item_id", F.lit(True).alias("listed"))
    issue_names = [*issue_counts, "unlisted_item"]
    return (
        item_issues_df.join(catalogue_items_df, "item_id", "left")
        .withColumn("unlisted_item", F.when(F.col("listed").isNull(), F.col("n_rows")))
        .agg(*(_total(name).alias(name) for name in ["n_rows", *issue_names]))
        .unpivot("n_rows", issue_names, "fault", "n")
        .select("fault", "n", F.try_divide("n", "n_rows").alias("share"))
    )


def estimate_audiences(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users per genre label, by UTC year and for ``all``.

    Only fixed-size HyperLogLog sketches are shuffled. The yearly sketches are merged into ``all``.
    """
    labels_df = materialize(
        genres.select("item_id", genre_labels("genres").alias("labels"))
    )
    dated_df = ratings.where(F.col("rated_at").isNotNull()).select(
        *PAIR, F.year(utc_date("rated_at")).alias("year")
    )
    yearly_df = (
        lookup(dated_df, labels_df, "item_id", "inner")
        .withColumn("label", F.explode("labels"))
        .groupBy("label", "year")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )
    periods = F.array(F.col("year").cast("string"), F.lit("all"))
    return (
        yearly_df.withColumn("period", F.explode(periods))
        .groupBy("label", "period")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        )
    )


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
