"""A registry of saved models, with a marker that points to the serving version.

Saved models are immutable. The marker is a small versioned file that references a fully written
model, so promotion copies no model data and an interruption always leaves a complete model serving.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stargauge.models.bias import BiasModel
from stargauge.sources import files, snapshots

_SERVING_MARKER_FILE = "_serving.json"


@dataclass(frozen=True)
class ModelVersion:
    """One version of a named model, with the genres of the catalogue it was built for."""

    name: str
    version: str
    model: BiasModel
    genres: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the effects and ``prediction`` to each row. Unknown keys have zero effect."""
        return self.model.predict(df, self.genres, unknown=0)


class ModelRegistry:
    """Stores models under ``models/<name>`` and the serving marker under ``decision``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._models = files.join_path(location, "models")
        self._decision = files.join_path(location, "decision")

    def add(self, name: str, model: BiasModel, genres: DataFrame) -> ModelVersion:
        """Save a new model version without promoting it, and return it reloaded from storage."""
        with snapshots.new_version(
            self._spark, files.join_path(self._models, name)
        ) as version_dir:
            model.write(version_dir)
            snapshots.write_parquet(genres, files.join_path(version_dir, "catalogue"))
        return self._read(name, version_dir.rpartition("/")[2])

    def promote(
        self, model_version: ModelVersion, decision_report: DataFrame
    ) -> DataFrame:
        """Atomically publish a version's serving marker and the report justifying its promotion."""
        marker = json.dumps(
            {"name": model_version.name, "version": model_version.version}
        )
        with snapshots.new_version(self._spark, self._decision) as version_dir:
            saved_report = snapshots.write_parquet(decision_report, version_dir)
            files.write_text(
                self._spark, files.join_path(version_dir, _SERVING_MARKER_FILE), marker
            )
        return saved_report

    def is_serving(self) -> bool:
        """Return whether any model version has been promoted."""
        return snapshots.is_published(self._spark, self._decision)

    def serving(self) -> ModelVersion:
        """Load the most recently promoted model version."""
        marker_path = files.join_path(
            snapshots.get_current_version(self._spark, self._decision),
            _SERVING_MARKER_FILE,
        )
        return self._read(**json.loads(files.read_text(self._spark, marker_path)))

    def _read(self, name: str, version: str) -> ModelVersion:
        version_dir = files.join_path(self._models, name, version)
        genres = self._spark.read.parquet(files.join_path(version_dir, "catalogue"))
        return ModelVersion(
            name, version, BiasModel.read(self._spark, version_dir), genres
        )
