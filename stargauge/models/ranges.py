"""Prediction intervals for the bias model, calibrated to a target coverage of future ratings.

The intervals are fitted on leave-one-out predictions of the training ratings, so users with a
single rating act as a proxy for cold-start users. Each bound is a quantile regression on the
prediction and on the error variance and count of the user's and the item's other ratings.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import double
from stargauge.models.bias import FULL_MODEL, ITEM, USER, BiasModel, Term, overall_mean
from stargauge.operators.linear import quantile_weights, weighted_sum
from stargauge.operators.totals import aggregate_by_each_key
from stargauge.session import run_concurrently
from stargauge.sources import files, snapshots
from stargauge.sources.scratch import materialize, release

LOWEST, HIGHEST = 0.5, 5.0
# Pseudo-counts that shrink each key's mean squared error toward the global one.
SPREAD_REGULARIZATION = {USER: 8.0, ITEM: 40.0}
# Intervals are widened or narrowed if they miss the target coverage by more than this.
COVERAGE_TOLERANCE = 0.015
# Features are binned at this width so that similar rows can be fitted as one weighted row.
FEATURE_STEP = 0.05

FEATURES = ("constant", "level", "bend", "spread", "tilt", "few_user", "few_item")

_METADATA_FILE = "ranges.json"


@dataclass(frozen=True)
class IntervalBounds:
    """Feature weights for each bound, and a calibration ``margin`` added on both sides."""

    lower: Mapping[str, float]
    upper: Mapping[str, float]
    margin: float = 0.0

    def ends(self) -> tuple[Column, Column]:
        """Return the lower and upper bound expressions, not clipped to the rating scale."""
        return (
            weighted_sum(self.lower) - self.margin,
            weighted_sum(self.upper) + self.margin,
        )


@dataclass(frozen=True)
class RangeModel:
    """A bias model with its per-user and per-item squared error sums and its interval bounds."""

    model: BiasModel
    variance: float
    squares: Mapping[Term, DataFrame]
    bounds: IntervalBounds

    @classmethod
    def fit(
        cls, ratings: DataFrame, genres: DataFrame, coverage: float = 0.9
    ) -> "RangeModel":
        """Fit the full model on valid ratings, then fit intervals with the target ``coverage``."""
        if not COVERAGE_TOLERANCE < coverage < 1 - COVERAGE_TOLERANCE:
            raise ValueError(f"no range can be learned for a coverage of {coverage}")
        model = BiasModel.fit(ratings, FULL_MODEL, attributes=genres)
        keys = [USER.key, ITEM.key]
        aggregates = {"n": F.count("square"), "total": F.sum("square")}
        sums = aggregate_by_each_key(
            _predict_leave_one_out(model, ratings), keys, **aggregates
        )
        (global_mse,) = sums[ITEM.key].agg(overall_mean()).first()
        squared_errors = {
            term: sums[term.key].select(
                term.key, F.col("total").alias(_squares_column_name(term))
            )
            for term in SPREAD_REGULARIZATION
        }
        base_model = cls(
            model, global_mse or 1.0, squared_errors, IntervalBounds({}, {})
        )
        binned = {
            name: F.rint(F.col(name) / FEATURE_STEP) * FEATURE_STEP for name in FEATURES
        }
        loo_predictions = _predict_leave_one_out(base_model._with_squares(), ratings)
        features = base_model._with_features(loo_predictions).withColumns(binned)
        bin_counts = materialize(
            features.groupBy(*FEATURES, "rating").agg(F.count("*").alias("n"))
        )
        bounds = _fit_bounds(bin_counts, coverage)
        release(bin_counts)
        return replace(base_model, bounds=bounds)

    def predict(self, df: DataFrame, genres: DataFrame) -> DataFrame:
        """Add ``prediction`` and the bounds ``lo, hi`` to each row. Unknown keys have zero effect.

        Bounds are clipped to the rating scale. All three are null if the training set was empty.
        """
        predictions = self._with_squares().predict(df, genres, unknown=0.0)
        features = self._with_features(predictions.withColumn("square", F.lit(0.0)))
        bounds = [
            F.when(F.isnotnull("prediction"), _clip_to_rating_scale(bound))
            for bound in self.bounds.ends()
        ]
        lo = F.least(*bounds).alias("lo")
        hi = F.greatest(*bounds).alias("hi")
        return features.select(*df.columns, "prediction", lo, hi)

    def save(self, location: str) -> None:
        """Atomically publish the model and its interval bounds."""
        with snapshots.new_version(self.model.spark, location) as version_dir:
            self.model.write(version_dir)
            snapshots.write_parts(
                {_squares_column_name(term): df for term, df in self.squares.items()},
                version_dir,
            )
            metadata = json.dumps(
                {"variance": self.variance, "bounds": asdict(self.bounds)}
            )
            files.write_text(
                self.model.spark, files.join_path(version_dir, _METADATA_FILE), metadata
            )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "RangeModel":
        """Load the latest model published to ``location`` by :meth:`save`."""
        version_dir = snapshots.get_current_version(spark, location)
        metadata = json.loads(
            files.read_text(spark, files.join_path(version_dir, _METADATA_FILE))
        )
        squared_errors = {
            term: spark.read.parquet(
                files.join_path(version_dir, _squares_column_name(term))
            )
            for term in (USER, ITEM)
        }
        model = BiasModel.read(spark, version_dir)
        return cls(
            model,
            metadata["variance"],
            squared_errors,
            IntervalBounds(**metadata["bounds"]),
        )

    def _with_squares(self) -> BiasModel:
        """Return the bias model with ``squares`` in its effect tables, so one join adds both."""
        effects = dict(self.model.effects)
        for term, squared_errors in self.squares.items():
            term_effects = effects[term].drop("total", "residual_sum")
            effects[term] = materialize(
                term_effects.join(squared_errors, term.key, "left")
            )
        return replace(self.model, effects=effects)

    def _with_features(self, predictions: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` columns, excluding each row's own squared error from them."""
        variance_ratio, features = F.lit(1.0), {}
        for term, strength in SPREAD_REGULARIZATION.items():
            n = F.coalesce(term.support, F.lit(0))
            loo_sse = F.coalesce(_squares_column_name(term), F.lit(0.0)) - F.col(
                "square"
            )
            variance_ratio *= (loo_sse / self.variance + strength) / (n + strength)
            features[f"few_{term.name}"] = self.model.strength / (
                n + self.model.strength
            )
        level = _clip_to_rating_scale(F.col("prediction")) - _clip_to_rating_scale(
            double(self.model.mu)
        )
        spread = F.sqrt(variance_ratio)
        features |= {
            "level": level,
            "bend": level**2,
            "spread": spread,
            "tilt": spread * level,
        }
        return predictions.withColumns(features | {"constant": F.lit(1.0)})


def evaluate_intervals(predictions: DataFrame) -> DataFrame:
    """Compute the intervals' empirical coverage and mean width: ``n, coverage, mean_width``."""
    return predictions.agg(
        F.count("*").alias("n"),
        F.avg(F.col("rating").between(F.col("lo"), F.col("hi")).cast("int")).alias(
            "coverage"
        ),
        F.avg(F.col("hi") - F.col("lo")).alias("mean_width"),
    )


def _predict_leave_one_out(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Predict each training row with its own residual excluded from every effect."""
    prediction = double(model.mu)
    for index, term in enumerate(FULL_MODEL):
        denominator = F.col(term.support) + model.strength
        loo_residual_sum = F.col(term.effect) * denominator - model.residual(
            FULL_MODEL[:index]
        )
        prediction += loo_residual_sum / (denominator - 1)
    # Cap the error at half the rating scale to limit the influence of outliers.
    capped_error = F.least(
        F.abs(F.col("rating") - prediction), F.lit((HIGHEST - LOWEST) / 2)
    )
    with_effects = model.attach(ratings)
    return with_effects.select(
        *(term.key for term in SPREAD_REGULARIZATION),
        *(
            name
            for name in map(_squares_column_name, SPREAD_REGULARIZATION)
            if name in with_effects.columns
        ),
        *(
            (F.col(term.support) - 1).alias(term.support)
            for term in SPREAD_REGULARIZATION
        ),
        F.round(_clip_to_rating_scale(F.col("rating")), 2).alias("rating"),
        prediction.alias("prediction"),
        (capped_error**2).alias("square"),
    )


def _fit_bounds(bin_counts: DataFrame, coverage: float) -> IntervalBounds:
    fit_quantile = partial(quantile_weights, bin_counts, FEATURES, "rating")
    quantiles = (1 - coverage) / 2, (1 + coverage) / 2
    bounds = IntervalBounds(
        *run_concurrently(
            bin_counts.sparkSession, *(partial(fit_quantile, q) for q in quantiles)
        )
    )
    # After clipping, the maximum rating is never below an interval, nor the minimum above one.
    lower, upper = bounds.ends()
    rating = F.col("rating")
    below = F.when(rating < HIGHEST, lower - rating)
    above = F.when(rating > LOWEST, rating - upper)
    coverage_limits = [coverage - COVERAGE_TOLERANCE, coverage + COVERAGE_TOLERANCE]
    nonconformity = F.round(F.greatest(below, above), 3)
    (margins,) = bin_counts.agg(
        F.percentile(nonconformity, coverage_limits, F.col("n"))
    ).first()
    return (
        replace(bounds, margin=min(max(0.0, margins[0]), margins[1]))
        if margins
        else bounds
    )


def _clip_to_rating_scale(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(LOWEST)), F.lit(HIGHEST))


def _squares_column_name(term: Term) -> str:
    return f"squares_{term.name}"
