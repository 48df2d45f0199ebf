"""Base class and shared types for engagement classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, lit

from playlens.ml.examples import Examples
from playlens.ml.features import Scaling
from playlens.ml.folds import FoldScheme
from playlens.ml.grids import Candidate
from playlens.schemas import LABELS, PREDICTED, PROBABILITY_COLUMNS, require_columns
from playlens.sources.files import Location

PROBABILITIES_COLUMN = "_chances"
ConfusionMatrix = list[list[int]]


@dataclass(frozen=True)
class ModelCard:
    """A model's training metadata, including everything needed to preprocess its input."""

    features: Sequence[str]
    classes: Sequence[str]
    scaling: Scaling
    settings: Candidate
    seed: int
    fit_tracks: int
    validation_f1: float | None = None

    @property
    def has_choice(self) -> bool:
        """Whether the training data contained at least two classes."""
        return len(self.classes) > 1


@dataclass(frozen=True)
class ValidationResult:
    """A candidate's per-fold confusion matrices and, optionally, a model refit on all examples."""

    matrices: Sequence[ConfusionMatrix]
    model: "Classifier | None" = None


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted model and its model card. With fewer than two classes, predictions are constant."""

    name: ClassVar[str]
    folds: ClassVar[FoldScheme]
    standardized: ClassVar[bool]

    card: ModelCard
    fitted: Any

    @classmethod
    def fit(
        cls,
        examples: Examples,
        params: Candidate,
        seed: int,
        blocks: tuple[int, ...] | None = None,
    ) -> "Classifier":
        """Fit a model on the given blocks of examples (all blocks by default)."""
        card = cls._card(examples, params, seed, blocks)
        return cls(card, cls._fit(examples, blocks, card) if card.has_choice else None)

    @classmethod
    def _card(
        cls,
        examples: Examples,
        params: Candidate,
        seed: int,
        blocks: tuple[int, ...] | None,
    ) -> ModelCard:
        class_counts = examples.class_sizes(blocks)
        scaling = (
            examples.scaling
            if cls.standardized
            else Scaling.identity(examples.features)
        )
        track_count = sum(class_counts.values())
        return ModelCard(
            examples.features, list(class_counts), scaling, params, seed, track_count
        )

    @classmethod
    @abstractmethod
    def cross_validate(
        cls,
        examples: Examples,
        candidates: Sequence[Candidate],
        seed: int,
        *,
        refit: bool = False,
    ) -> list[ValidationResult]:
        """Fit and evaluate each candidate on each fold.

        With `refit`, subclasses also fit each candidate on all examples if that requires no extra
        passes over the data.
        """

    def predict(self, df: DataFrame) -> DataFrame:
        """Add label, confidence and class probabilities to batch or streaming imputed features."""
        require_columns(df, self.card.features, f"the input of {self.name}")
        classes = list(self.card.classes or LABELS)
        if self.fitted is None:
            scored_df = df.withColumn(
                PROBABILITIES_COLUMN, lit([1 / len(classes)] * len(classes))
            )
        else:
            scored_df = self._with_chances(df)
        probs = col(PROBABILITIES_COLUMN)
        confidence = array_max(PROBABILITIES_COLUMN)
        argmax_position = array_position(probs, confidence).cast("int")
        return scored_df.select(
            *df.columns,
            element_at(lit(classes), argmax_position).alias(PREDICTED),
            confidence.alias("confidence"),
            *[
                (probs[classes.index(label)] if label in classes else lit(0.0)).alias(
                    column
                )
                for label, column in zip(LABELS, PROBABILITY_COLUMNS)
            ],
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances, or an empty dict if the model type does not provide them."""
        features = self.card.features
        weights = [0.0] * len(features) if self.fitted is None else self._importances()
        return {name: float(weight) for name, weight in zip(features, weights)}

    def save(self, model_dir: Location) -> None:
        (model_dir / "card.json").write_json(asdict(self.card))
        if self.fitted is not None:
            self._save_fitted(model_dir)

    @classmethod
    def load(cls, model_dir: Location) -> "Classifier":
        metadata = (model_dir / "card.json").read_json()
        card = ModelCard(**{**metadata, "scaling": Scaling(**metadata["scaling"])})
        return cls(card, cls._load_fitted(model_dir) if card.has_choice else None)

    @classmethod
    @abstractmethod
    def _fit(
        cls, examples: Examples, blocks: tuple[int, ...] | None, card: ModelCard
    ) -> Any:
        """Train the underlying model on data with two or three classes."""

    @abstractmethod
    def _with_chances(self, df: DataFrame) -> DataFrame:
        """Add `PROBABILITIES_COLUMN`, an array with one probability per class in `card.classes`."""

    @property
    def _class_codes(self) -> list[int]:
        return [LABELS.index(label) for label in self.card.classes]

    def _importances(self) -> Sequence[float]:
        return ()

    @abstractmethod
    def _save_fitted(self, model_dir: Location) -> None:
        """Save the model returned by `_fit`."""

    @classmethod
    @abstractmethod
    def _load_fitted(cls, model_dir: Location) -> Any:
        """Load the model saved by `_save_fitted`."""
