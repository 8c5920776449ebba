"""Readers for the Parquet tables in a corpus directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stargauge.sources import files
from stargauge.sources.sizing import ensure_parallelism


@dataclass(frozen=True)
class Corpus:
    """Reads each table from ``<folder>/<name>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns ``doc_id, text, lang, source, n_chars``."""
        return ensure_parallelism(self._read("documents"))

    @property
    def pages(self) -> DataFrame:
        """Raw crawled pages, with columns ``page_id, url, html``."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with columns ``vec_id, embedding``."""
        return self._read("embeddings")

    @property
    def conversations(self) -> DataFrame:
        """One row per conversation turn, with columns ``conv_id, turn, role, text``."""
        return self._read("conversations")

    def labels(self, name: str) -> DataFrame:
        """Return ``doc_id, label`` for labelled documents, from column ``quality`` or ``toxic``."""
        return self._read("labels").select("doc_id", name).toDF("doc_id", "label")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.join_path(self.folder, f"{name}.parquet"))
