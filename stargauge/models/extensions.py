"""Evaluate candidate effects for extending the item-user model by their holdout RMSE."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.dates import utc_date
from stargauge.functions.numeric import (
    double,
    power_of_two_floor,
    root_mean_square,
    shrunk_mean,
)
from stargauge.functions.text import genre_labels, release_year
from stargauge.models.bias import (
    DEFAULT_STRENGTH,
    ITEM,
    ITEM_MODEL,
    ITEM_USER_MODEL,
    USER,
    BiasModel,
)
from stargauge.operators.joins import lookup, stack
from stargauge.session import create_local_df
from stargauge.sources.scratch import materialize

NO_FEATURE = "none"


def popularity_gains(
    train_df: DataFrame, holdout_df: DataFrame, strength: float = DEFAULT_STRENGTH
) -> DataFrame:
    """Fit an effect ``b_p`` per popularity band before the item effect, and compare the RMSE.

    Items are banded by their rating count, rounded down to a power of two. This lets a sparsely
    rated item shrink towards items of similar popularity instead of towards the global mean.
    """
    model = BiasModel.fit(train_df, ITEM_MODEL, strength)
    items = model.effects[ITEM].withColumn("band", power_of_two_floor("n"))
    bands = materialize(
        items.groupBy("band").agg(
            F.count("*").alias("n_items"),
            F.sum("n").alias("n"),
            (F.sum("residual_sum") / (F.sum("n") + strength)).alias("b_p"),
        )
    )
    mu = double(model.mu)
    n = F.col("n")
    b_p = F.col("b_p")
    predictions = {
        "plain": mu + F.col("b_i"),
        "extended": mu + b_p + (F.col("residual_sum") - n * b_p) / (n + strength),
    }
    banded_items = lookup(items, bands.select("band", "b_p"), "band")
    item_lookup = materialize(
        banded_items.withColumns(predictions).select("item_id", "band", *predictions)
    )

    residuals = {name: F.col("rating") - F.col(name) for name in predictions}
    user_effects = (
        shrunk_mean(residuals[name], strength).alias(f"b_u_{name}")
        for name in predictions
    )
    user_lookup = materialize(
        lookup(train_df, item_lookup, "item_id").groupBy("user_id").agg(*user_effects)
    )

    matched_df = lookup(holdout_df, item_lookup, "item_id", "inner")
    rmse_cols = (
        root_mean_square(residuals[name] - F.col(f"b_u_{name}")).alias(f"rmse_{name}")
        for name in predictions
    )
    errors = (
        lookup(matched_df, user_lookup, "user_id", "inner", origin=holdout_df)
        .groupBy("band")
        .agg(F.count("*").alias("n_scored"), *rmse_cols)
    )
    return bands.join(errors, "band", "left").fillna(0, ["n_scored"])


def third_effect_gains(
    train_df: DataFrame,
    holdout_df: DataFrame,
    catalogue: DataFrame,
    strength: float = DEFAULT_STRENGTH,
) -> DataFrame:
    """Evaluate genres, release year, month and weekday each as a third effect after item and user.

    All four are fitted in one pass and scored in another. Nulls form their own group.
    """
    attributes = catalogue.select(
        "item_id", "genres", release_year("title").alias("release_year")
    )
    rating_date = utc_date("rated_at")
    date_features = {"month": F.month(rating_date), "weekday": F.weekday(rating_date)}
    features = ["genres", "release_year", *date_features]
    join_keys = ["feature", "value"]
    train_df = train_df.withColumns(date_features)
    holdout_df = holdout_df.withColumns(date_features)
    item_model = BiasModel.fit(train_df, ITEM_MODEL, strength, attributes)
    model, sums = item_model.extend(train_df, USER, features)

    def compute_effects(feature: str) -> DataFrame:
        value = F.col(feature).cast("string").alias("value")
        n = F.col("n_scored")
        effect = F.col("residual_sum") / (n + float(strength))
        return sums[feature].where(n > 0).select(value, effect.alias("effect"))

    effects = materialize(
        stack({name: compute_effects(name) for name in features}, "feature")
    )
    candidates = [NO_FEATURE, *features]
    scored_df = (
        model.attach(holdout_df, "inner")
        .withColumns({"residual": model.residual(), NO_FEATURE: F.lit(None)})
        .select("residual", *(F.col(name).cast("string") for name in candidates))
        .unpivot("residual", candidates, *join_keys)
    )
    rmse = root_mean_square(F.col("residual") - F.coalesce("effect", F.lit(0.0)))
    errors = (
        lookup(scored_df, effects, join_keys, null_safe=True)
        .groupBy("feature")
        .agg(F.count("*").alias("n_scored"), rmse.alias("rmse"))
    )
    group_counts = effects.groupBy("feature").agg(F.count("*").alias("n_groups"))
    candidates_df = create_local_df(
        train_df.sparkSession, zip([NO_FEATURE, *features]), "feature string"
    )
    comparison_df = candidates_df.join(group_counts, "feature", "left").join(
        errors, "feature", "left"
    )
    return comparison_df.fillna(0, ["n_groups", "n_scored"])


def genre_affinity(
    ratings: DataFrame, genres: DataFrame, strength: float = DEFAULT_STRENGTH
) -> DataFrame:
    """Compute each user's affinity for each genre label, net of the user and item effects."""
    labels = genres.select("item_id", genre_labels("genres").alias("labels"))
    model = BiasModel.fit(ratings, ITEM_USER_MODEL, strength, labels)
    return (
        model.attach(ratings)
        .withColumn("label", F.explode("labels"))
        .groupBy("user_id", "label")
        .agg(
            F.count("*").alias("n"),
            shrunk_mean(model.residual(), strength).alias("affinity"),
        )
    )
