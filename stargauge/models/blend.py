"""A linear blend that corrects the item-user model with additional features.

A feature that included a row's own rating would leak the target. Effects and genre affinities are
sums divided by counts, so each training row's contribution can be subtracted from them. That gives
leave-one-out features for all rows without a holdout set.
"""

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.dates import utc_date
from stargauge.functions.numeric import sum_columns, double
from stargauge.functions.text import genre_labels, release_year
from stargauge.models.bias import (
    ITEM,
    ITEM_MODEL,
    ITEM_USER_MODEL,
    MEAN_MODEL,
    USER,
    BiasModel,
    Term,
    Terms,
)
from stargauge.operators.joins import lookup
from stargauge.operators.linear import ridge_weights
from stargauge.sources import files, snapshots
from stargauge.sources.scratch import materialize

# With little data the ridge penalty keeps the correction near zero and the blend near its baseline.
PENALTY = 10.0

_WEIGHTS_FILE = "weights.json"


@dataclass(frozen=True)
class BlendModel:
    """A baseline bias model, per-user residual totals by genre label, and feature weights."""

    baseline: BiasModel
    likings: DataFrame
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, ratings: DataFrame, catalogue: DataFrame, penalty: float = PENALTY
    ) -> "BlendModel":
        """Fit the baseline and genre affinities, then regress the residuals on the features."""
        attributes = catalogue.select(
            "item_id",
            F.array_distinct(genre_labels("genres")).alias("labels"),
            release_year("title").alias("released"),
        )
        baseline = BiasModel.fit(ratings, ITEM_USER_MODEL, attributes=attributes)
        genre_stats = F.struct(
            F.count("*").alias("n"), F.sum(baseline.residual()).alias("total")
        )
        affinities = materialize(
            baseline.attach(ratings)
            .withColumn("label", F.explode("labels"))
            .groupBy("user_id", "label")
            .agg(genre_stats.alias("liking"))
            .groupBy("user_id")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("label", "liking"))).alias(
                    "likings"
                )
            )
        )
        model = cls(baseline, affinities, {})
        features = model._features(leave_out=True)
        residual = (
            baseline.residual(MEAN_MODEL) - F.col("item_effect") - F.col("user_effect")
        )
        train_df = (
            model._attach(ratings).withColumns(features).withColumn("target", residual)
        )
        return replace(
            model, weights=ridge_weights(train_df, list(features), "target", penalty)
        )

    def predict_known(self, df: DataFrame) -> DataFrame:
        """Return the rows with a known user and item, adding ``baseline`` and ``prediction``."""
        features = self._features(leave_out=False)
        correction = sum_columns(
            weight * features[name] for name, weight in self.weights.items()
        )
        known_df = self._attach(df).withColumn("baseline", self.baseline.prediction())
        return known_df.withColumn("prediction", F.col("baseline") + correction)

    def save(self, path: str) -> None:
        """Publish the whole model atomically."""
        spark = self.likings.sparkSession
        with snapshots.new_version(spark, path) as version_dir:
            self.baseline.write(files.join_path(version_dir, "baseline"))
            snapshots.write_parquet(
                self.likings, files.join_path(version_dir, "likings")
            )
            files.write_text(
                spark,
                files.join_path(version_dir, _WEIGHTS_FILE),
                json.dumps(self.weights),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BlendModel":
        """Load the latest model version published to ``path`` by :meth:`save`."""
        version_dir = snapshots.get_current_version(spark, path)
        return cls(
            BiasModel.read(spark, files.join_path(version_dir, "baseline")),
            spark.read.parquet(files.join_path(version_dir, "likings")),
            json.loads(
                files.read_text(spark, files.join_path(version_dir, _WEIGHTS_FILE))
            ),
        )

    def _attach(self, df: DataFrame) -> DataFrame:
        return lookup(
            self.baseline.attach(df, "inner"), self.likings, "user_id", origin=df
        )

    def _features(self, leave_out: bool) -> dict[str, Column]:
        """Build features, bounded or log-scaled to limit the impact of outlier years and times."""
        count_offset = self.baseline.strength - int(leave_out)

        def get_excluded_residual(terms: Terms) -> Column:
            return self.baseline.residual(terms) if leave_out else F.lit(0.0)

        def compute_effect(term: Term, prior_terms: Terms) -> Column:
            residual_sum = F.col(term.effect) * (
                F.col(term.support) + self.baseline.strength
            )
            return (residual_sum - get_excluded_residual(prior_terms)) / (
                F.col(term.support) + count_offset
            )

        def add_affinity(acc: Column, label: Column) -> Column:
            stats = F.try_element_at("likings", label)
            affinity = (stats["total"] - get_excluded_residual(ITEM_USER_MODEL)) / (
                stats["n"] + count_offset
            )
            return acc + F.coalesce(affinity, F.lit(0.0))

        total_affinity = F.aggregate("labels", F.lit(0.0), add_affinity)
        rating_date = utc_date("rated_at")
        features = {
            "constant": F.lit(1.0),
            "item_effect": compute_effect(ITEM, MEAN_MODEL),
            "user_effect": compute_effect(USER, ITEM_MODEL),
            "genre_liking": F.try_divide(total_affinity, F.size("labels")),
            "popularity": F.log(ITEM.support),
            "activity": F.log(USER.support),
            "vintage": F.tanh((F.col("released") - 2000) / 20),
            "film_age": F.tanh((F.year(rating_date) - F.col("released")) / 10),
            "weekend": (F.weekday(rating_date) >= 5).cast("double"),
        }
        return {name: F.coalesce(value, double(0)) for name, value in features.items()}
