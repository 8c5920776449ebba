"""Item and user effects, updated incrementally from the rating feed.

The tables store additive counts and sums. Every new rating changes the global mean and therefore
every item effect, so storing item effects would require a full rewrite per micro-batch. User
effects are based on a frozen mean and are upserted as they change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.models.bias import (
    DEFAULT_STRENGTH,
    ITEM,
    ITEM_MODEL,
    ITEM_USER_MODEL,
    USER,
    BiasModel,
    rating_totals,
)
from stargauge.sources import files, snapshots
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize
from stargauge.streaming.job import EventJob, load_or_fit_model
from stargauge.streaming.tables import latest_by, sum_by

_ITEM_TOTALS_SCHEMA = "item_id bigint, n bigint, total double"
_USER_EFFECTS_SCHEMA = "user_id bigint, n_history bigint, n_new bigint, b_u double"


class ItemEffects(EventJob):
    """Maintains the global mean and item effects over all events and the history at first start."""

    def __init__(
        self, history_df: DataFrame, output: str, strength: float = DEFAULT_STRENGTH
    ):
        super().__init__(history_df.sparkSession, output)
        self._strength = strength
        self._history = files.join_path(output, "history_totals")
        if not snapshots.is_published(self.spark, self._history):
            snapshots.write_table(rating_totals(history_df, "item_id"), self._history)
        self._events = self.table(
            "event_totals", _ITEM_TOTALS_SCHEMA, sum_by("item_id")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._events.commit(rating_totals(batch, "item_id"), batch_id)

    def model(self) -> BiasModel:
        """Return the current item model, with each item's event count in the ``n_new`` column."""
        history_df = snapshots.read_table(
            self.spark, self._history, _ITEM_TOTALS_SCHEMA
        )
        events_df = self._events.read().withColumn("n_new", F.col("n"))
        totals_df = sum_by("item_id")(
            history_df.withColumn("n_new", F.lit(0)).unionByName(events_df)
        )
        return BiasModel.from_totals(totals_df, ITEM, self._strength)

    def result(self) -> DataFrame:
        return self.model().effects[ITEM].select("item_id", "n", "n_new", "b_i")


class UserEffects(EventJob):
    """Maintains effects for users in the feed, relative to an item model frozen at first start."""

    def __init__(
        self, history_df: DataFrame, output: str, strength: float = DEFAULT_STRENGTH
    ):
        super().__init__(history_df.sparkSession, output)
        model_path = files.join_path(output, "history_model")
        self._frozen = load_or_fit_model(
            history_df, ITEM_USER_MODEL, model_path, strength=strength
        )
        schema = "user_id bigint, n_new bigint, new_sum double"
        self._events = self.table("event_sums", schema, sum_by("user_id"))
        self._effects = self.table(
            "effects", _USER_EFFECTS_SCHEMA, latest_by("user_id", order=("n_new",))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch.select(*PAIR, "rating"))
        residual = F.col("rating") - F.col("prediction")
        batch_sums_df = (
            self._frozen.reduced_to(ITEM_MODEL)
            .predict(events_df, unknown=0)
            .groupBy("user_id")
            .agg(F.count("*").alias("n_new"), F.sum(residual).alias("new_sum"))
        )
        users_df = self._events.commit(batch_sums_df, batch_id).select("user_id")
        running_sums_df = sum_by("user_id")(
            self._events.read_parts().join(users_df, "user_id", "semi")
        )
        history_df = self._frozen.effects[USER].withColumnRenamed("n", "n_history")
        joined_df = running_sums_df.join(
            history_df.join(users_df, "user_id", "semi"), "user_id", "left"
        ).fillna(0)
        total = F.col("residual_sum") + F.col("new_sum")
        n = F.col("n_history") + F.col("n_new")
        self._effects.commit(
            joined_df.withColumn("b_u", total / (n + self._frozen.strength)), batch_id
        )

    def result(self) -> DataFrame:
        return self._effects.read()
