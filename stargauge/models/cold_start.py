"""Cold-start predictions for unrated films, based on their genre labels.

A ridge regression fits the effects of rated films with an intercept plus one weight per label.
Films are grouped by label set, so the problem size scales with the label sets, not the films.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numeric import double
from stargauge.functions.text import genre_labels
from stargauge.models.bias import DEFAULT_STRENGTH, ITEM, ITEM_MODEL, BiasModel
from stargauge.operators.joins import lookup
from stargauge.operators.linear import conjugate_gradient
from stargauge.session import create_local_df
from stargauge.sources.scratch import materialize, materialize_with_metrics

# Real labels are never empty, so the empty string is reserved for the intercept.
INTERCEPT_LABEL = ""
# Up to this many weights the normal equations are small enough to collect and solve on the driver.
MAX_DIRECT_WEIGHTS = 300
TOLERANCE_PER_FILM = 1e-12


@dataclass(frozen=True)
class LabelModel:
    """An item bias model and a ``label, weight`` table fitted to its effects."""

    items: BiasModel
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        genres: DataFrame,
        strength: float = DEFAULT_STRENGTH,
        max_direct: int = MAX_DIRECT_WEIGHTS,
    ) -> "LabelModel":
        """Fit on the rated films in ``genres``, weighted equally. The intercept is unpenalized."""
        item_model = BiasModel.fit(ratings, ITEM_MODEL, strength)
        rated_films = _with_genre_key(genres).join(item_model.effects[ITEM], "item_id")
        genre_totals = materialize(
            rated_films.groupBy("kind").agg(
                F.count("*").alias("films"), F.sum("b_i").alias("total")
            )
        )
        penalty = F.when(F.col("label") == INTERCEPT_LABEL, 0.0).otherwise(strength)
        system, metrics = materialize_with_metrics(
            _explode_labels(genre_totals)
            .groupBy("label")
            .agg(
                penalty.alias("penalty"),
                F.sum("total").alias("rhs"),
                (F.sum("films") + penalty).alias("diagonal"),
                (F.sum("films") * TOLERANCE_PER_FILM).alias("tolerance"),
            ),
            size=F.count("*"),
        )
        solve = _solve_directly if metrics["size"] <= max_direct else _solve_iteratively
        return cls(item_model, solve(system, genre_totals))

    def expected_ratings(self, genres: DataFrame) -> DataFrame:
        """Return each film's rating count ``n`` and the rating predicted from its labels."""
        films = _with_genre_key(genres)
        predictions = materialize(
            lookup(
                _explode_labels(films.select("kind").distinct()), self.weights, "label"
            )
            .groupBy("kind")
            .agg((double(self.items.mu) + F.sum("weight")).alias("expected_rating"))
        )
        rating_counts = self.items.effects[ITEM].select("item_id", "n")
        return (
            lookup(films, predictions, "kind")
            .join(rating_counts, "item_id", "left")
            .select("item_id", F.coalesce("n", F.lit(0)).alias("n"), "expected_rating")
        )


def _with_genre_key(genres: DataFrame) -> DataFrame:
    return genres.select("item_id", F.coalesce("genres", F.lit("")).alias("kind"))


def _explode_labels(kinds: DataFrame, output_col: str = "label") -> DataFrame:
    return kinds.withColumn(
        output_col, F.explode(F.array_append(genre_labels("kind"), INTERCEPT_LABEL))
    )


def _solve_directly(system: DataFrame, kinds: DataFrame) -> DataFrame:
    equations = system.collect()
    label_index = {equation.label: i for i, equation in enumerate(equations)}
    matrix = np.diag([equation.penalty for equation in equations])
    cooccurrences = (
        _explode_labels(_explode_labels(kinds), "other")
        .groupBy("label", "other")
        .sum("films")
    )
    for label, other_label, film_count in cooccurrences.collect():
        matrix[label_index[label], label_index[other_label]] += film_count
    weights = np.linalg.solve(matrix, [equation.rhs for equation in equations])
    return create_local_df(
        system.sparkSession, zip(label_index, weights), "label string, weight double"
    )


def _solve_iteratively(system: DataFrame, kinds: DataFrame) -> DataFrame:
    design_matrix = materialize(_explode_labels(kinds.select("kind", "films")))

    def multiply(weights: DataFrame) -> DataFrame:
        weighted = lookup(design_matrix, weights, "label")
        fitted = weighted.groupBy("kind").agg(F.sum("value").alias("fitted"))
        gram_terms = design_matrix.join(fitted, "kind").select(
            "label", (F.col("films") * F.col("fitted")).alias("part")
        )
        penalty_terms = weights.join(system, "label").select(
            "label", (F.col("penalty") * F.col("value")).alias("part")
        )
        return (
            gram_terms.unionByName(penalty_terms)
            .groupBy("label")
            .agg(F.sum("part").alias("product"))
        )

    return conjugate_gradient(system, "label", multiply).select(
        "label", F.col("x").alias("weight")
    )
