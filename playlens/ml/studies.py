"""Logistic regression analyses: grid search scores, coefficients and yearly backtests."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from playlens.config import DEFAULTS
from playlens.evaluation.quality import MATRIX, with_quality_metrics
from playlens.ml import logistic
from playlens.ml.examples import Examples, TrainingData
from playlens.ml.folds import FOLD_NUMBERS, STRATIFIED, FoldScheme
from playlens.ml.grids import FULL_GRIDS, INVERSE_STRENGTHS
from playlens.ml.kinds import LogisticRegression
from playlens.ml.search import cross_validate_candidates, select_best_trial
from playlens.operators.frames import create_local_frame
from playlens.schemas import LABELS


def grid_scores(data: TrainingData) -> DataFrame:
    """Return the macro F1 of every logistic regression grid candidate on each stratified fold."""
    examples = data.examples(STRATIFIED)
    candidates = FULL_GRIDS[LogisticRegression.name]
    trials = cross_validate_candidates(
        LogisticRegression, examples, candidates, DEFAULTS.training.seed
    )
    num_tracks = sum(examples.counts.values())
    best = select_best_trial(trials)
    rows = [
        (
            candidate_no,
            *trial.settings.values(),
            num_tracks,
            *trial.fold_f1,
            trial.mean_f1,
            trial is best,
        )
        for candidate_no, trial in enumerate(trials, 1)
    ]
    schema = {
        "candidate_no": "int",
        "inverse_strength": "double",
        "balanced": "boolean",
        "penalty": "string",
        "fit_tracks": "bigint",
        **{f"f1_fold_{fold}": "double" for fold in FOLD_NUMBERS},
        "mean_f1": "double",
        "is_best": "boolean",
    }
    return create_local_frame(data.matrix.sparkSession, rows, schema)


def _iter_coefficients(
    examples: Examples, fit: logistic.FitResult
) -> Iterator[tuple[str, str, float]]:
    """Yield (class, term, coefficient) for observed classes, or nothing if fewer than two exist."""
    class_counts = examples.class_sizes()
    for label, weights in zip(LABELS, fit.coefficients.tolist()):
        if len(class_counts) > 1 and label in class_counts:
            for term, weight in zip([*examples.features, "intercept"], weights):
                yield label, term, weight


def coefficients(data: TrainingData, inverse_strength: float = 1.0) -> DataFrame:
    """Return the converged L2 model's coefficients and objective (total loss plus penalty)."""
    examples = data.examples()
    num_tracks = sum(examples.counts.values())
    [fit] = logistic.fit_all(examples, [logistic.Problem(inverse_strength, "l2")])
    rows = [
        (*term, fit.objective * num_tracks, num_tracks)
        for term in _iter_coefficients(examples, fit)
    ]
    schema = {
        "class_name": "string",
        "term": "string",
        "coefficient": "double",
        "objective": "double",
        "fit_tracks": "bigint",
    }
    return create_local_frame(data.matrix.sparkSession, rows, schema)


def l1_regularization_path(
    data: TrainingData, inverse_strengths: Sequence[float] = INVERSE_STRENGTHS
) -> DataFrame:
    """Return L1 coefficients per inverse regularization strength; dropped features are exactly 0."""
    examples = data.examples()
    fits = logistic.fit_all(
        examples, [logistic.Problem(value, "l1") for value in inverse_strengths]
    )
    rows = [
        (step, label, term, inverse_strength, weight, fit.objective)
        for step, (inverse_strength, fit) in enumerate(zip(inverse_strengths, fits), 1)
        for label, term, weight in _iter_coefficients(examples, fit)
    ]
    schema = {
        "step_no": "int",
        "class_name": "string",
        "term": "string",
        "inverse_strength": "double",
        "coefficient": "double",
        "objective": "double",
    }
    return create_local_frame(data.matrix.sparkSession, rows, schema)


def yearly_backtest(
    data: TrainingData, first_year: int = 2022, last_year: int = 2024
) -> DataFrame:
    """For each year, train on all earlier tracks and evaluate on that year's new tracks."""
    year_by_fold = dict(enumerate(range(first_year, last_year + 1), 1))
    block = greatest(F.year("ts_min") - first_year + 1, lit(0))
    scheme = FoldScheme(
        lambda tracks_df: tracks_df.withColumn("block", block),
        {fold: tuple(range(fold)) for fold in year_by_fold},
    )
    examples = data.examples(scheme, data.matrix.filter(F.year("ts_min") <= last_year))
    [cv_result] = LogisticRegression.cross_validate(
        examples, [{}], DEFAULTS.training.seed
    )

    rows = []
    for (fold, year), matrix in zip(year_by_fold.items(), cv_result.matrices):
        num_train = sum(examples.class_sizes(scheme.fit_blocks[fold]).values())
        num_test = sum(examples.class_sizes([fold]).values())
        rows.append(
            (year, num_train, num_test, matrix if num_train and num_test else None)
        )
    schema = {
        "test_year": "int",
        "fit_tracks": "bigint",
        "test_tracks": "bigint",
        MATRIX: "array<array<bigint>>",
    }
    results_df = create_local_frame(data.matrix.sparkSession, rows, schema)
    return with_quality_metrics(results_df).select(*schema, "accuracy", "f1_macro")
