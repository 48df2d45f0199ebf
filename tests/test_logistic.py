"""Test the logistic regression solver against optimality conditions and MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from playlens.ml import logistic, studies
from playlens.ml.examples import TrainingData
from playlens.ml.features import Scaling, label_index
from playlens.ml.folds import STRATIFIED
from playlens.operators.frames import create_local_frame
from playlens.plans.catalog import load_reference_sql
from playlens.schemas import CATEGORY, FEATURES, LABELS, TRACK
from tests.compare import run_sql

TERMS = (*FEATURES, "intercept")


@pytest.fixture(scope="module")
def arrays(sample_dir):
    """Return scaled features with an intercept column, label indices and stratified fold IDs."""
    features_sql = load_reference_sql("standardized_features")
    folds_sql = load_reference_sql("stratified_folds")
    rows = run_sql(
        sample_dir,
        f"SELECT * FROM ({features_sql}) JOIN ({folds_sql}) USING (track_uri)",
    )
    x = np.array([[row.get(term, 1.0) for term in TERMS] for row in rows])
    return (
        x,
        np.array([row["label"] for row in rows]),
        np.array([row["fold"] for row in rows]),
    )


def to_coefficient_matrix(rows):
    coefficients = {(row.class_name, row.term): row.coefficient for row in rows}
    return np.array([[coefficients[label, term] for term in TERMS] for label in LABELS])


def loss_and_gradient(weights, x, labels):
    """Return the summed negative log-likelihood and its gradient."""
    logits = x @ weights.T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    one_hot = np.eye(len(LABELS))[labels]
    return -(log_probs * one_hot).sum(), (np.exp(log_probs) - one_hot).T @ x


def test_l2_objective_is_no_worse_than_mllib(training_data, arrays):
    x, labels, _ = arrays

    def objective(weights):
        return (
            loss_and_gradient(weights, x, labels)[0] + (weights[:, :-1] ** 2).sum() / 2
        )

    rows = studies.coefficients(training_data).collect()
    weights = to_coefficient_matrix(rows)
    assert (rows[0].objective, rows[0].fit_tracks) == (
        pytest.approx(objective(weights)),
        len(x),
    )
    assert weights[:, -1].sum() == pytest.approx(0, abs=1e-9)

    scaled_df = training_data.examples().frame.select(
        label_index(LABELS, CATEGORY).alias("label"),
        *training_data.scaling.columns(FEATURES),
    )
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(scaled_df)
    model = LogisticRegression(regParam=1 / len(x), standardization=False).fit(
        assembled_df
    )
    mllib_weights = np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )
    assert objective(weights) <= objective(mllib_weights) * (1 + 1e-5)


def test_l1_path_satisfies_optimality_conditions(training_data, arrays):
    x, labels, _ = arrays
    path = studies.l1_regularization_path(training_data).collect()
    nonzero_counts = []
    for step in range(1, 7):
        rows = [row for row in path if row.step_no == step]
        weights = to_coefficient_matrix(rows)
        penalty = 1 / rows[0].inverse_strength
        loss, gradient = loss_and_gradient(weights, x, labels)
        scaled_gradient = gradient[:, :-1] / penalty
        signs = np.sign(weights[:, :-1])
        penalized_loss = loss + penalty * np.abs(weights[:, :-1]).sum()
        assert rows[0].objective == pytest.approx(penalized_loss / len(x))
        assert scaled_gradient[signs != 0] == pytest.approx(
            -signs[signs != 0], abs=0.05
        )
        assert np.abs(scaled_gradient).max() <= 1.05
        nonzero_counts.append(np.count_nonzero(signs))
    assert nonzero_counts[0] == 0 < nonzero_counts[1] < nonzero_counts[-1]


def test_balanced_fit_uses_only_training_folds(training_data, arrays):
    x, labels, folds = arrays
    problem = logistic.Problem(0.1, balanced=True, fit_blocks=(1, 3), check_block=2)
    # Overstate the partition count so Spark aggregates the partial sums, as it does on a cluster.
    examples = replace(training_data.examples(STRATIFIED), partitions=1000)
    [fit] = logistic.fit_all(
        replace(examples, frame=examples.frame.repartition(3)), [problem]
    )

    gradient = np.zeros_like(fit.coefficients)
    for label in range(3):
        mask = (labels == label) & (folds != 2)
        class_weight = (folds != 2).sum() / (3 * mask.sum())
        gradient += (
            class_weight * loss_and_gradient(fit.coefficients, x[mask], labels[mask])[1]
        )
    assert -0.1 * gradient[:, :-1] == pytest.approx(fit.coefficients[:, :-1], abs=0.05)

    expected = np.zeros((3, 3), dtype=int)
    np.add.at(
        expected,
        (labels[folds == 2], (x[folds == 2] @ fit.coefficients.T).argmax(1)),
        1,
    )
    assert fit.check_matrix == expected.tolist()


def test_grid_search_flags_first_top_scoring_candidate(training_data):
    rows = sorted(studies.grid_scores(training_data).collect())
    assert [row[:4] for row in rows[:3]] == [
        (1, 0.001, True, "l1"),
        (2, 0.001, True, "l2"),
        (3, 0.001, False, "l1"),
    ]
    [best] = [row for row in rows if row.is_best]
    assert len(rows) == 24
    assert best == max(rows, key=lambda row: row.mean_f1)
    assert best.mean_f1 == pytest.approx(
        (best.f1_fold_1 + best.f1_fold_2 + best.f1_fold_3) / 3
    )
    assert best.mean_f1 > 0.95


def test_backtest_trains_only_on_prior_years(training_data, sample_dir):
    gold = run_sql(sample_dir, load_reference_sql("dated_gold"))
    tracks = [row for row in gold if row["data_split"] != "unknown"]
    rows = studies.yearly_backtest(training_data).collect()
    assert sorted(row.test_year for row in rows) == [2022, 2023, 2024]
    for row in rows:
        test_labels = [
            track[CATEGORY] for track in tracks if track["ts_min"].year == row.test_year
        ]
        assert row.fit_tracks == sum(
            track["ts_min"].year < row.test_year for track in tracks
        )
        assert list(map(sum, row.confusion_matrix)) == list(
            map(test_labels.count, LABELS)
        )
        assert row.accuracy > 0.95 and row.f1_macro > 0.95


def test_extreme_outliers_do_not_cause_premature_convergence(spark):
    # Synthetic tracks, a few of which have thousands of times more plays than the rest.
    rng = np.random.default_rng(4)
    score = rng.random(2_000)
    plays = rng.pareto(0.7, 2_000)
    labels = np.digitize(score + rng.normal(0, 0.01, 2_000), [0.3, 0.7])
    rows = zip(map(str, range(2_000)), np.take(LABELS, labels).tolist(), score, plays)
    schema = {TRACK: "string", CATEGORY: "string", "score": "double", "plays": "double"}
    tracks_df = create_local_frame(spark, rows, schema)
    data = TrainingData(
        tracks_df, ["score", "plays"], Scaling.of(tracks_df, ["score", "plays"])
    )
    [fit] = logistic.fit_all(data.examples(tracks=tracks_df), [logistic.Problem(100.0)])

    scaled = [(column - column.mean()) / column.std() for column in (score, plays)]
    x = np.column_stack([*scaled, np.ones(2_000)])

    def objective(weights):
        return (
            loss_and_gradient(weights, x, labels)[0]
            + (weights[:, :-1] ** 2).sum() / 200
        )

    perturbations = (
        rng.normal(size=(300, 3, 3)) * np.logspace(-3, 0, 300)[:, None, None]
    )
    assert (
        objective(fit.coefficients)
        <= min(map(objective, fit.coefficients + perturbations)) * 1.0001
    )


def test_converges_on_separable_data_with_weak_regularization(spark):
    # Synthetic tracks. The per-row penalty matches inverse strength 100 on ten million tracks.
    x = np.random.default_rng(6).normal(size=(20_000, 2))
    labels = np.digitize(x.sum(axis=1), [-1, 1])
    rows = zip(map(str, range(len(x))), np.take(LABELS, labels).tolist(), *x.T)
    schema = {TRACK: "string", CATEGORY: "string", "one": "double", "other": "double"}
    tracks_df = create_local_frame(spark, rows, schema)
    data = TrainingData(tracks_df, ["one", "other"], Scaling.identity(["one", "other"]))
    [fit] = logistic.fit_all(
        data.examples(tracks=tracks_df), [logistic.Problem(50_000.0, "l1")]
    )
    logits = np.column_stack([x, np.ones(len(x))]) @ fit.coefficients.T
    assert (logits.argmax(axis=1) == labels).all()


def test_solver_passes_read_one_packed_chunk_per_partition(training_data, monkeypatch):
    original_add_up = logistic.add_up
    row_counts = set()

    def spy_add_up(chunks, *args):
        row_counts.add(chunks.count())
        return original_add_up(chunks, *args)

    monkeypatch.setattr(logistic, "add_up", spy_add_up)
    examples = training_data.examples(STRATIFIED)
    [fit] = logistic.fit_all(examples, [logistic.Problem(0.001, check_block=1)])
    assert row_counts == {examples.partitions}
    assert list(map(sum, fit.check_matrix)) == list(examples.class_sizes([1]).values())


def test_raises_when_solver_does_not_converge(training_data, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        logistic.fit_all(training_data.examples(), [logistic.Problem()])
