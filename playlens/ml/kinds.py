"""Random forest, boosted trees, logistic regression and neural network classifiers."""

import io
from abc import abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from itertools import islice, product
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exp, expr, greatest

from playlens.evaluation.pairs import add_weights_from_label
from playlens.evaluation.quality import build_confusion_matrices
from playlens.functions.numeric import total
from playlens.ml import boosting, forest, logistic, network
from playlens.ml.classifier import (
    PROBABILITIES_COLUMN,
    Classifier,
    ConfusionMatrix,
    ModelCard,
    ValidationResult,
)
from playlens.ml.examples import Examples
from playlens.ml.folds import EXPANDING_WINDOW, STRATIFIED
from playlens.ml.grids import Candidate
from playlens.ml.trees import Trees, softmax
from playlens.schemas import CATEGORY
from playlens.session import map_concurrently
from playlens.sources.files import Location

MAX_TREE_DEPTH = 30
TREES_PER_FILE = 10


def _probabilities_column(
    predict_proba: Callable[[list[np.ndarray]], np.ndarray],
    features: Iterable[Column | str],
) -> Column:
    """Build a class probability array column. `predict_proba` must return shape (rows, classes)."""

    @arrow_udf("array<double>")
    def predict_proba_udf(*columns: pa.Array) -> pa.Array:
        probs = predict_proba(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        offsets = np.arange(0, probs.size + 1, probs.shape[1])
        return pa.ListArray.from_arrays(offsets, probs.ravel())

    return predict_proba_udf(*features)


class RandomForest(Classifier):
    """Random forest classifier. Hyperparameters: `trees`, `depth`, `leaf_size` and `balanced`."""

    name = "random_forest"
    folds = EXPANDING_WINDOW
    standardized = False

    @classmethod
    def cross_validate(
        cls,
        examples: Examples,
        candidates: Sequence[Candidate],
        seed: int,
        *,
        refit: bool = False,
    ) -> list[ValidationResult]:
        """Cross-validate candidates sequentially, so only one candidate's forests are in memory."""
        spark = examples.frame.sparkSession
        folds = examples.scheme.fit_blocks

        def evaluate_fold(params: Candidate, fold: int) -> ConfusionMatrix:
            model = cls.fit(examples, params, seed, folds[fold])
            predictions_df = add_weights_from_label(
                model.predict(examples.rows([fold])), CATEGORY
            )
            return build_confusion_matrices(predictions_df, []).first()[0]

        evaluators = (partial(evaluate_fold, params) for params in candidates)
        return [
            ValidationResult(map_concurrently(spark, evaluator, folds))
            for evaluator in evaluators
        ]

    @classmethod
    def _fit(
        cls, examples: Examples, blocks: tuple[int, ...] | None, card: ModelCard
    ) -> Any:
        params = {**card.settings, "depth": card.settings["depth"] or MAX_TREE_DEPTH}
        return forest.fit(
            examples, forest.Problem(**params, fit_blocks=blocks), card.seed
        )

    def _with_chances(self, df: DataFrame) -> DataFrame:
        compute_votes = forest.broadcast_vote_function(df.sparkSession, self.fitted)
        class_codes = self._class_codes

        def predict_proba(columns: list[np.ndarray]) -> np.ndarray:
            # Trees with an empty bootstrap sample don't vote. If none vote, use equal probabilities.
            votes = compute_votes(columns)[:, class_codes]
            votes[~votes.any(axis=1)] = 1
            return votes / votes.sum(axis=1, keepdims=True)

        return df.withColumn(
            PROBABILITIES_COLUMN,
            _probabilities_column(predict_proba, self.card.features),
        )

    def _importances(self) -> Sequence[float]:
        return self.fitted.importances

    def _save_fitted(self, folder: Location) -> None:
        trees = [np.frombuffer(tree.packed(), np.uint8) for tree in self.fitted.trees]
        for part, start in enumerate(range(0, len(trees), TREES_PER_FILE)):
            buffer = io.BytesIO()
            np.savez(buffer, *trees[start : start + TREES_PER_FILE])
            (folder / f"trees-{part}.npz").write_bytes(buffer.getvalue())
        buffer = io.BytesIO()
        np.savez(buffer, edges=self.fitted.edges, parts=part + 1)
        (folder / "forest.npz").write_bytes(buffer.getvalue())

    @classmethod
    def _load_fitted(cls, folder: Location) -> Any:
        def read_npz(name: str) -> Mapping[str, np.ndarray]:
            return np.load(io.BytesIO((folder / f"{name}.npz").read_bytes()))

        metadata = read_npz("forest")
        packed_trees = (
            tree
            for part in range(metadata["parts"])
            for tree in read_npz(f"trees-{part}").values()
        )
        return forest.Forest(
            metadata["edges"], [*map(forest.Tree.unpack, packed_trees)]
        )


class _SharedPassClassifier(Classifier):
    """Base for classifiers that fit all candidates and folds in shared passes over the data."""

    @classmethod
    def cross_validate(
        cls,
        examples: Examples,
        candidates: Sequence[Candidate],
        seed: int,
        *,
        refit: bool = False,
    ) -> list[ValidationResult]:
        folds = examples.scheme.fit_blocks
        splits = [
            {"fit_blocks": blocks, "check_block": fold}
            for fold, blocks in folds.items()
        ]
        if refit:
            splits.append({})
        problems = [
            {**params, **split} for params, split in product(candidates, splits)
        ]
        solutions = iter(cls._solve(examples, problems, seed))

        results = []
        for params in candidates:
            fitted, confusion_matrices = zip(*islice(solutions, len(splits)))
            card = cls._card(examples, params, seed, None)
            model = cls(card, fitted[-1]) if refit and card.has_choice else None
            results.append(ValidationResult(confusion_matrices[: len(folds)], model))
        return results

    @classmethod
    def _fit(
        cls, examples: Examples, blocks: tuple[int, ...] | None, card: ModelCard
    ) -> Any:
        [(fitted, _)] = cls._solve(
            examples, [{**card.settings, "fit_blocks": blocks}], card.seed
        )
        return fitted

    @classmethod
    @abstractmethod
    def _solve(
        cls, examples: Examples, problems: Sequence[Candidate], seed: int
    ) -> list[tuple[Any, ConfusionMatrix]]:
        """Return the fitted model and validation confusion matrix for each problem.

        Each fitted model covers all three labels.
        """


class BoostedTrees(_SharedPassClassifier):
    """Gradient-boosted trees classifier.

    Hyperparameters: `trees`, `depth`, `learning_rate`, `row_share` and `feature_share`.
    """

    name = "boosted_trees"
    folds = EXPANDING_WINDOW
    standardized = False

    @classmethod
    def _solve(
        cls, examples: Examples, problems: Sequence[Candidate], seed: int
    ) -> list[tuple[Any, ConfusionMatrix]]:
        results = boosting.fit_all(
            examples, [boosting.FitSpec(**params) for params in problems], seed
        )
        return [(result.ensemble, result.check_matrix) for result in results]

    def _with_chances(self, df: DataFrame) -> DataFrame:
        ensemble = self.fitted
        class_codes = self._class_codes

        def predict_proba(columns: list[np.ndarray]) -> np.ndarray:
            return softmax(ensemble.margins(columns)[class_codes]).T

        return df.withColumn(
            PROBABILITIES_COLUMN,
            _probabilities_column(predict_proba, self.card.features),
        )

    def _importances(self) -> Sequence[float]:
        gains = self.fitted.gains
        return gains / gains.sum() if gains.any() else gains

    def _save_fitted(self, folder: Location) -> None:
        ensemble, buffer = self.fitted, io.BytesIO()
        arrays = {
            "edges": ensemble.edges,
            "gains": ensemble.step_gains,
            **asdict(ensemble.trees),
        }
        np.savez_compressed(buffer, **arrays)
        (folder / "trees.npz").write_bytes(buffer.getvalue())

    @classmethod
    def _load_fitted(cls, folder: Location) -> Any:
        arrays = dict(np.load(io.BytesIO((folder / "trees.npz").read_bytes())))
        edges = arrays.pop("edges")
        gains = arrays.pop("gains")
        return boosting.Ensemble(edges, Trees(**arrays), gains)


class LogisticRegression(_SharedPassClassifier):
    """Logistic regression classifier that predicts with native Spark SQL expressions.

    Hyperparameters: `inverse_strength`, `penalty` and `balanced`.
    """

    name = "logistic_regression"
    folds = STRATIFIED
    standardized = True

    @classmethod
    def _solve(
        cls, examples: Examples, problems: Sequence[Candidate], seed: int
    ) -> list[tuple[Any, ConfusionMatrix]]:
        results = logistic.fit_all(
            examples, [logistic.Problem(**params) for params in problems]
        )
        return [(result.coefficients, result.check_matrix) for result in results]

    def _with_chances(self, df: DataFrame) -> DataFrame:
        terms = [*map(self.card.scaling.sql, self.card.features), "1"]
        logits = {
            f"_logit_{i}": expr(
                " + ".join(f"{w!r}D * {x}" for w, x in zip(weights, terms))
            )
            for i, weights in enumerate(self.fitted[self._class_codes].tolist())
        }
        exp_logits = {name: exp(col(name) - greatest(*logits)) for name in logits}
        probs = array(*[col(name) / total(map(col, exp_logits)) for name in exp_logits])
        return (
            df.withColumns(logits)
            .withColumns(exp_logits)
            .withColumn(PROBABILITIES_COLUMN, probs)
        )

    def _importances(self) -> Sequence[float]:
        return np.abs(self.fitted[self._class_codes, :-1]).mean(axis=0)

    def _save_fitted(self, folder: Location) -> None:
        (folder / "coefficients.json").write_json(self.fitted.tolist())

    @classmethod
    def _load_fitted(cls, folder: Location) -> Any:
        return np.array((folder / "coefficients.json").read_json())


class NeuralNet(_SharedPassClassifier):
    """Multilayer perceptron. Hyperparameters: `hidden` (hidden layer sizes) and `max_iterations`."""

    name = "mlp"
    folds = STRATIFIED
    standardized = True

    @classmethod
    def _solve(
        cls, examples: Examples, problems: Sequence[Candidate], seed: int
    ) -> list[tuple[Any, ConfusionMatrix]]:
        results = network.fit_all(
            examples, [network.Problem(**params) for params in problems], seed
        )
        return [(result.network, result.check_matrix) for result in results]

    def _with_chances(self, df: DataFrame) -> DataFrame:
        fitted = self.fitted
        class_codes = self._class_codes

        def predict_proba(columns: list[np.ndarray]) -> np.ndarray:
            return softmax(fitted.margins(columns)[class_codes]).T

        scaled_features = [
            expr(self.card.scaling.sql(name)) for name in self.card.features
        ]
        return df.withColumn(
            PROBABILITIES_COLUMN, _probabilities_column(predict_proba, scaled_features)
        )

    def importances(self) -> dict[str, float]:
        return {}

    def _save_fitted(self, folder: Location) -> None:
        payload = {"sizes": self.fitted.sizes, "weights": self.fitted.weights.tolist()}
        (folder / "network.json").write_json(payload)

    @classmethod
    def _load_fitted(cls, folder: Location) -> Any:
        payload = (folder / "network.json").read_json()
        return network.Network(payload["sizes"], np.array(payload["weights"]))


CLASSIFIER_TYPES: dict[str, type[Classifier]] = {
    classifier_cls.name: classifier_cls
    for classifier_cls in (RandomForest, BoostedTrees, LogisticRegression, NeuralNet)
}
