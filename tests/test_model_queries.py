"""End-to-end tests for named queries that fit models, using synthetic plays with edge cases."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pytest

from playlens.plans.catalog import get_named_queries, load_reference_sql
from playlens.schemas import CATEGORY, FEATURES, LABELS, MODEL_NAMES, SPLIT, TRACK
from tests import made_up
from tests.answers import assert_valid_predictions, formula_agreement_rate, macro_f1
from tests.compare import run_sql

CANDIDATES_DAY = date(2025, 2, 1)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rng = random.Random(9)
    edge_case_tables = made_up.make_edge_case_tables()
    scorable = [row for row in edge_case_tables["new_plays"] if row["ms_played"] != -1]
    csv_texts = [
        made_up.csv_text(scorable),
        made_up.csv_text(scorable, [TRACK, "ms_played"]),
        "",
    ]
    plays = made_up.make_edge_case_plays(rng, 5_000, tracks=2_500)
    candidate_tables = {"plays": made_up.make_edge_case_plays(rng, 5_000, tracks=2_500)}
    candidate_dir = made_up.write_folder(
        tmp_path_factory.mktemp("candidates"), candidate_tables
    )
    for track in run_sql(candidate_dir, load_reference_sql("gold_tracks")):
        edge_case_tables["track_features"].append(
            {**track, "batch_date": CANDIDATES_DAY}
        )
    return edge_case_tables | {"plays": plays, "play_files": made_up.exports(csv_texts)}


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return made_up.write_folder(tmp_path_factory.mktemp("learnable"), tables)


@pytest.fixture(scope="module")
def gold(data_dir):
    return run_sql(data_dir, load_reference_sql("gold_tracks"))


@pytest.fixture(scope="module")
def running(spark, data_dir, request):
    """Run the selected queries concurrently, since one query on small tables leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = {item.callspec.params["name"] for item in selected_tests}

    def run_query(name):
        return get_named_queries()[name](spark, data_dir).collect()

    pool = ThreadPoolExecutor(3)
    yield {name: pool.submit(run_query, name) for name in sorted(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(running, name):
    return running[name].result()


def parametrize_queries(*names):
    return pytest.mark.parametrize("name", names)


def assert_accurate_on_the_test_split(predictions, gold):
    assert_valid_predictions(predictions)
    held_out = sorted(
        (row[TRACK], row[CATEGORY]) for row in gold if row[SPLIT] == "test"
    )
    assert sorted((row[TRACK], row[CATEGORY]) for row in predictions) == held_out
    pairs = [(row[CATEGORY], row.predicted_engagement) for row in predictions]
    assert sum(actual == predicted for actual, predicted in pairs) / len(pairs) >= 0.9
    assert macro_f1(pairs) >= 0.9


@parametrize_queries(
    "train_random_forest",
    "train_boosted_trees",
    "train_logistic_regression",
    "train_neural_net",
)
def test_tuned_model_is_accurate(rows, gold):
    assert_accurate_on_the_test_split(rows, gold)


@parametrize_queries("evaluate_saved_models")
def test_every_saved_model_is_accurate(rows, gold):
    for model in MODEL_NAMES:
        assert_accurate_on_the_test_split(
            [row for row in rows if row.model_name == model], gold
        )


@parametrize_queries("run_from_gold_file")
def test_gold_file_run_returns_all_tracks_and_scores_test_split(rows, gold):
    assert_accurate_on_the_test_split(
        [row for row in rows if row.confidence is not None], gold
    )
    assert dict(row[:2] for row in rows) == {
        row[TRACK]: row["track_name_first"] for row in gold
    }
    fit_count = sum(row[SPLIT] in ("train", "validation") for row in gold)
    assert {row.fit_tracks for row in rows} == {fit_count}


@parametrize_queries("train_and_select_models")
def test_selects_first_top_scoring_model(rows, gold):
    test_label_counts = Counter(row[CATEGORY] for row in gold if row[SPLIT] == "test")
    models = sorted(rows, key=lambda row: MODEL_NAMES.index(row.model_name))
    for row in models:
        matrix = row.confusion_matrix
        assert list(map(sum, matrix)) == [test_label_counts[label] for label in LABELS]
        assert row.accuracy == sum(matrix[i][i] for i in range(3)) / row.test_tracks
    [best] = [row for row in models if row.is_best]
    assert len(models) == 4 and best.meets_criteria
    assert best == max(models, key=lambda row: row.composite)


@parametrize_queries("run_all_stages")
def test_every_stage_reports_input_and_output_row_counts(rows, tables, gold):
    play_count = len(tables["plays"])
    split_counts = Counter(row[SPLIT] for row in gold)
    assert [(row.stage, row.rows_in, row.rows_out) for row in sorted(rows)] == [
        ("eda", play_count, 1),
        ("processing", play_count, len(gold)),
        ("training", split_counts["train"] + split_counts["validation"], 4),
        ("evaluation", split_counts["test"], 4 * split_counts["test"]),
        ("dashboard", len(gold), len(gold)),
        ("deployment", 4, 4),
    ]


@parametrize_queries("score_new_plays", "score_play_files")
def test_scoring_agrees_with_engagement_formula(rows, data_dir):
    assert_valid_predictions(rows)
    assert formula_agreement_rate(rows, data_dir) >= 0.8


@parametrize_queries("score_feature_batches")
def test_predictions_on_play_derived_features_agree_with_formula(
    rows, tables, data_dir
):
    # Features for other dates are sampled independently, so no set of plays could produce them.
    assert_valid_predictions(rows)
    assert len(rows) == len(tables["track_features"])
    candidates = [row for row in rows if row.batch_date == CANDIDATES_DAY]
    assert formula_agreement_rate(candidates, data_dir) >= 0.9


@parametrize_queries("score_with_all_models")
def test_every_model_scores_every_input_row(rows, tables):
    assert_valid_predictions(rows)
    input_keys = [
        (row.get(TRACK), row["batch_date"]) for row in tables["track_features"]
    ]
    expected = Counter((model, *key) for model in MODEL_NAMES for key in input_keys)
    assert Counter(row[:3] for row in rows) == expected


@parametrize_queries("stream_score_features")
def test_stream_scores_every_input_row(rows, tables):
    assert_valid_predictions(rows)
    assert len(rows) == len(tables["track_features"])
    labels = {
        row[TRACK]: row[CATEGORY] for row in tables["track_features"] if CATEGORY in row
    }
    candidates = [row for row in rows if row.batch_date == CANDIDATES_DAY]
    assert (
        macro_f1([(labels[row[TRACK]], row.predicted_engagement) for row in candidates])
        >= 0.9
    )


@parametrize_queries("grid_search_scores")
def test_best_grid_search_candidate_is_accurate(rows):
    [best] = [row for row in rows if row.is_best]
    assert best.mean_f1 == max(row.mean_f1 for row in rows) >= 0.9


@parametrize_queries("yearly_model_backtest")
def test_backtest_is_accurate_for_every_year(rows):
    assert len(rows) == 3 and all(
        row.accuracy >= 0.85 and row.f1_macro >= 0.8 for row in rows
    )


@parametrize_queries("model_feature_importance")
def test_top_features_are_main_engagement_components(rows):
    top_features = [row.feature for row in rows if row.place == 1]
    assert len(top_features) == 3 and set(top_features) <= {
        *FEATURES[:3],
        "ms_played_mean",
    }


def negative_log_likelihood(coefficient_rows, tracks):
    """Return the negative log-likelihood of the track labels under one logistic model."""
    loss = 0.0
    for track in tracks:
        logits = Counter()
        for row in coefficient_rows:
            logits[row.class_name] += row.coefficient * track.get(row.term, 1.0)
        loss += np.logaddexp.reduce([*logits.values()]) - logits[LABELS[track["label"]]]
    return loss


@pytest.fixture(scope="module")
def fitting(data_dir):
    scaled_tracks = run_sql(data_dir, load_reference_sql("standardized_features"))
    return [track for track in scaled_tracks if track[SPLIT] != "test"]


@parametrize_queries("logistic_coefficients")
def test_l2_objective_is_consistent_with_coefficients(rows, fitting):
    penalty = sum(row.coefficient**2 / 2 for row in rows if row.term != "intercept")
    assert rows[0].objective == pytest.approx(
        negative_log_likelihood(rows, fitting) + penalty
    )


@parametrize_queries("sparse_logistic_path")
def test_l1_objectives_are_consistent_with_coefficients(rows, fitting):
    for step in range(1, 7):
        step_rows = [row for row in rows if row.step_no == step]
        l1_norm = sum(
            abs(row.coefficient) for row in step_rows if row.term != "intercept"
        )
        penalized_loss = (
            negative_log_likelihood(step_rows, fitting)
            + l1_norm / step_rows[0].inverse_strength
        )
        assert step_rows[0].objective == pytest.approx(penalized_loss / len(fitting))


@parametrize_queries("alert_driven_retraining")
def test_promotes_candidate_only_if_f1_improves(rows):
    [outcome] = rows
    assert "data_drift" in outcome.triggers
    is_better = (
        outcome.held_out_pairs > 0 and outcome.candidate_f1 > outcome.deployed_f1
    )
    assert outcome.decision == ("promoted" if is_better else "kept")
