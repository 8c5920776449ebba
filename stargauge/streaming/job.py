"""Base classes for streaming jobs, covering checkpointing and query execution."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stargauge.models.bias import DEFAULT_STRENGTH, BiasModel, Terms
from stargauge.session import set_if_unset, get_shuffle_partitions
from stargauge.sources import files, snapshots
from stargauge.sources.dataset import feed_events
from stargauge.sources.scratch import scratch_scope
from stargauge.streaming.tables import BatchTable, Combiner, concatenated

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_settings_lock = threading.Lock()


class StreamJob(ABC):
    """A job that updates tables under ``output`` and resumes from the checkpoint stored there."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(
        self,
        source: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute").

        Without an ``interval``, the query processes all available data and stops.

        The checkpoint fixes ``state_partitions`` on the first start, so size it for the job's
        lifetime. It defaults to the session's shuffle partition count.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(source)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", files.join_path(self.output, "checkpoint"))
            .trigger(**trigger)
        )
        with _state_store_settings(
            self.spark, state_partitions or get_shuffle_partitions(self.spark)
        ):
            return writer.start()

    def catch_up(
        self, source: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(source, state_partitions=state_partitions).awaitTermination()
        return self.result()

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`process`."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table. Safe while the stream is running."""

    def table(
        self, name: str, schema: str, combiner: Combiner = concatenated
    ) -> BatchTable:
        """Return an output table, stored alongside the checkpoint to keep batch IDs consistent."""
        return BatchTable(
            self.spark, files.join_path(self.output, name), schema, combiner
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)


class EventJob(StreamJob):
    """A job that must count every valid event in the rating feed exactly once.

    Duplicates can arrive at any time and late events must not be dropped, so deduplication uses no
    watermark: the state store retains every event ID, evenly distributed across its partitions.
    """

    def prepare(self, source: DataFrame) -> DataFrame:
        return feed_events(source)


def load_or_fit_model(
    history_df: DataFrame,
    terms: Terms,
    location: str,
    attributes_df: DataFrame | None = None,
    strength: float = DEFAULT_STRENGTH,
) -> BiasModel:
    """Fit and save a model on a job's first start, and load the same model on every restart."""
    if not snapshots.is_published(history_df.sparkSession, location):
        BiasModel.fit(history_df, terms, strength, attributes_df).save(location)
    return BiasModel.load(history_df.sparkSession, location)


@contextmanager
def _state_store_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily configure the state store, defaulting to RocksDB as state can exceed the heap."""
    with _settings_lock:
        original_partitions = get_shuffle_partitions(spark)
        added_keys = set_if_unset(
            spark,
            {
                STATE_STORE_SETTING: ROCKSDB_PROVIDER,
                PARTITIONS_SETTING: original_partitions,
            },
        )
        spark.conf.set(PARTITIONS_SETTING, partitions)
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_SETTING, original_partitions)
            for key in added_keys:
                spark.conf.unset(key)
