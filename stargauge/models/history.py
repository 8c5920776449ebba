"""Point-in-time item and user effects for each rating, for training without look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.models.bias import DEFAULT_STRENGTH
from stargauge.operators.running import Timeline
from stargauge.operators.skew import Salt
from stargauge.sources.schemas import RATING_COLUMNS
from stargauge.sources.scratch import materialize


def effects_as_of(ratings: DataFrame, strength: float = DEFAULT_STRENGTH) -> DataFrame:
    """Add point-in-time ``n_item, n_user, mu, b_i, b_u, prediction`` to each valid rating.

    Only strictly earlier ratings are used; those with equal or later timestamps have no influence.
    A user's effect is the regularized mean of their residuals, each from the item model as of that
    rating. The earliest ratings have null ``mu`` and ``prediction``, and their residuals count as
    zero. Ratings without a timestamp are dropped.
    """
    dated_df = ratings.where(F.isnotnull("rated_at")).select(*RATING_COLUMNS)
    timeline = Timeline.of(dated_df, "rated_at")
    rating, mu, n_item, n_user = map(F.col, ("rating", "mu", "n_item", "n_user"))

    global_totals = timeline.totals_before(dated_df, [], "rating", ("n", "total"))
    with_mean = global_totals.select(
        *RATING_COLUMNS, F.try_divide("total", "n").alias("mu")
    )

    item_totals = timeline.totals_before(
        with_mean, ["item_id"], "rating", ("n_item", "total"), dated_df
    )
    b_i = F.zeroifnull(
        F.try_divide(F.col("total") - n_item * mu, n_item + float(strength))
    )
    residual = F.zeroifnull(rating - mu - F.col("b_i"))
    with_item_effect = item_totals.withColumn("b_i", b_i).drop("total")

    if Salt.for_hot_keys(dated_df.select("user_id")):
        residuals_df = materialize(with_item_effect.withColumn("e", residual))
        user_totals = timeline.totals_before(
            residuals_df, ["user_id"], "e", ("n_user", "total")
        )
    else:
        user_totals = timeline.whole_totals_before(
            with_item_effect, ["user_id"], residual, ("n_user", "total")
        )
    b_u = F.zeroifnull(F.try_divide("total", n_user + float(strength)))
    effects = user_totals.select(
        *RATING_COLUMNS, n_item, n_user, mu, "b_i", b_u.alias("b_u")
    )
    return effects.withColumn("prediction", mu + F.col("b_i") + F.col("b_u"))
