"""Hyperparameter tuning by cross-validated macro F1."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import islice

from playlens.config import DEFAULTS, TrainingSettings
from playlens.evaluation.quality import MATRIX, with_quality_metrics
from playlens.ml.classifier import Classifier
from playlens.ml.examples import Examples, TrainingData
from playlens.ml.folds import NO_FOLDS, FoldScheme
from playlens.ml.grids import Candidate, candidates_for
from playlens.ml.kinds import CLASSIFIER_TYPES
from playlens.operators.frames import create_local_frame
from playlens.session import map_concurrently

log = logging.getLogger(__name__)

# Up to this many candidates, refitting all during cross-validation is cheaper than extra passes.
MAX_EARLY_REFITS = 3


@dataclass(frozen=True)
class Trial:
    """A candidate and its macro F1 on each fold; a fold without tracks scores 0."""

    settings: Candidate
    fold_f1: Sequence[float]
    model: Classifier | None = None

    @property
    def mean_f1(self) -> float:
        return sum(self.fold_f1) / len(self.fold_f1)


def cross_validate_candidates(
    model_cls: type[Classifier],
    examples: Examples,
    candidates: Sequence[Candidate],
    seed: int,
) -> list[Trial]:
    """Cross-validate the candidates on the folds of the examples."""
    refit = len(candidates) <= MAX_EARLY_REFITS
    cv_results = model_cls.cross_validate(examples, candidates, seed, refit=refit)
    matrices_df = create_local_frame(
        examples.frame.sparkSession,
        enumerate(matrix for cv_result in cv_results for matrix in cv_result.matrices),
        {"trial_no": "int", MATRIX: "array<array<bigint>>"},
    )
    score_rows = (
        with_quality_metrics(matrices_df).select("trial_no", "f1_macro").collect()
    )
    scores = (f1 or 0.0 for _, f1 in sorted(score_rows))
    return [
        Trial(params, list(islice(scores, len(cv_result.matrices))), cv_result.model)
        for params, cv_result in zip(candidates, cv_results)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1, taking the first on ties."""
    return max(trials, key=lambda trial: trial.mean_f1)


def tune(
    model_cls: type[Classifier],
    examples: Examples,
    candidates: Sequence[Candidate],
    seed: int,
) -> Classifier:
    """Fit the best candidate on all examples; the model card records its parameters and score."""
    if len(candidates) == 1 or len(examples.class_sizes()) < 2:
        return model_cls.fit(examples, candidates[0], seed)
    best = select_best_trial(
        cross_validate_candidates(model_cls, examples, candidates, seed)
    )
    log.info(
        "%s: chose %s with macro F1 %.4f",
        model_cls.name,
        dict(best.settings),
        best.mean_f1,
    )
    model = best.model or model_cls.fit(examples, best.settings, seed)
    return replace(model, card=replace(model.card, validation_f1=best.mean_f1))


def fit_models(
    data: TrainingData, settings: TrainingSettings = DEFAULTS.training
) -> list[Classifier]:
    """Tune and fit the configured model types concurrently, sharing their folds."""
    spark = data.matrix.sparkSession
    model_classes = [
        model_cls
        for name, model_cls in CLASSIFIER_TYPES.items()
        if name in settings.models
    ]

    def get_fold_scheme(model_cls: type[Classifier]) -> FoldScheme:
        return (
            model_cls.folds
            if len(candidates_for(model_cls.name, settings)) > 1
            else NO_FOLDS
        )

    schemes = list(dict.fromkeys(map(get_fold_scheme, model_classes)))
    examples = dict(zip(schemes, map_concurrently(spark, data.examples, schemes)))

    def fit(model_cls: type[Classifier]) -> Classifier:
        candidates = candidates_for(model_cls.name, settings)
        return tune(
            model_cls, examples[get_fold_scheme(model_cls)], candidates, settings.seed
        )

    return map_concurrently(spark, fit, model_classes)
