"""Versioned storage for trained models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlens.evaluation.selection import best_model
from playlens.ml.classifier import Classifier
from playlens.ml.kinds import CLASSIFIER_TYPES
from playlens.session import map_concurrently
from playlens.sources.files import Location
from playlens.sources.tables import VersionedFolder


class ModelStore:
    """A directory of versioned models; the latest version of each model type is deployed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the names of saved model types, or raise `FileNotFoundError` if there are none."""
        saved_names = [
            name for name in CLASSIFIER_TYPES if self._versions(name).exists()
        ]
        if not saved_names:
            raise FileNotFoundError(f"There are no saved models at {self.path}")
        return saved_names

    def save(self, models: Iterable[Classifier]) -> None:
        def publish(model: Classifier) -> None:
            self._versions(model.name).publish(
                lambda path: model.save(Location(self.spark, path))
            )

        map_concurrently(self.spark, publish, models)

    def load(self, name: str) -> Classifier:
        if name not in self.names():
            raise FileNotFoundError(f"There is no saved model {name!r} at {self.path}")
        return CLASSIFIER_TYPES[name].load(
            Location(self.spark, self._versions(name).current_path())
        )

    def load_all(self) -> list[Classifier]:
        """Load all saved models, skipping model types that were never trained."""
        return map_concurrently(self.spark, self.load, self.names())

    def best_name(self, metrics_df: DataFrame) -> str:
        """Return the name of the best-scoring saved model, falling back to the first saved name."""
        saved_names = self.names()
        if len(saved_names) == 1:
            return saved_names[0]
        selection = best_model(
            metrics_df.filter(col("model_name").isin(saved_names))
        ).first()
        return saved_names[0] if selection.is_fallback else selection.best_model
