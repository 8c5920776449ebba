"""Diagnostic tables for inspecting a fitted model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.text import genre_labels
from stargauge.models.bias import DEFAULT_STRENGTH, GENRES, ITEM, USER, BiasModel
from stargauge.operators.histograms import build_equal_width_histograms
from stargauge.operators.rankings import DEFAULT_TOP_K, get_top_items


def shrinkage(items: DataFrame, strength: float = DEFAULT_STRENGTH) -> DataFrame:
    """Return each item's raw and regularized effects, with ``sqrt_n`` for sizing plot markers."""
    residual_sum = F.col("residual_sum")
    n = F.col("n")
    return items.select(
        "item_id",
        n,
        F.sqrt(n).alias("sqrt_n"),
        (residual_sum / n).alias("b_i_raw"),
        (residual_sum / (n + strength)).alias("b_i_regularized"),
    )


def compute_histograms(raw_model: BiasModel, activity: DataFrame) -> DataFrame:
    """Compute histograms of an unregularized full model and of per-user rating counts ``n``."""
    return build_equal_width_histograms(
        {
            "item_mean": raw_model.effects[ITEM].select(F.col("total") / F.col("n")),
            "user_effect": raw_model.effects[USER].select(USER.effect),
            "user_activity": activity.select("n"),
            "genre_effect": raw_model.effects[GENRES].select(GENRES.effect),
        }
    )


def top_items_by_genre(
    items: DataFrame, catalogue: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` items by effect for each individual genre ``label``."""
    joined_df = items.join(catalogue, "item_id")
    return get_top_items(
        joined_df.withColumn("label", F.explode(genre_labels("genres"))), ["label"], k
    )
