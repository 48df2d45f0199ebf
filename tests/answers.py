"""Pure Python assertions and metrics for classifier predictions."""

import pytest

from playlens.plans.catalog import load_reference_sql
from playlens.schemas import FEATURES, LABELS, PROBABILITY_COLUMNS
from tests.compare import run_sql


def assert_valid_predictions(predictions):
    assert predictions
    for row in predictions:
        probabilities = {
            label: row[name] for label, name in zip(LABELS, PROBABILITY_COLUMNS)
        }
        assert min(probabilities.values()) >= 0 and sum(
            probabilities.values()
        ) == pytest.approx(1, abs=1e-9)
        assert (
            row.confidence
            == max(probabilities.values())
            == probabilities[row.predicted_engagement]
        )


def macro_f1(pairs):
    """Return the mean F1 score over the labels present in the (actual, predicted) pairs."""
    labels = [label for pair in pairs for label in pair]
    scores = [
        2 * pairs.count((label, label)) / labels.count(label) for label in set(labels)
    ]
    return sum(scores) / len(scores)


def formula_agreement_rate(predictions, data_dir):
    """Return the fraction of predictions that match the gold formula's label for their features."""

    def compute_raw_score(row):
        return sum(
            row[name] * weight
            for name, weight in zip(FEATURES, (0.35, 0.25, 0.2, 0.1, 0.1))
        )

    raw_scores = [
        compute_raw_score(row)
        for row in run_sql(data_dir, load_reference_sql("gold_tracks"))
    ]
    min_score = min(raw_scores)
    max_score = max(raw_scores)

    def compute_label(row):
        score = (compute_raw_score(row) - min_score) / (max_score - min_score)
        return "High" if score >= 0.75 else "Medium" if score >= 0.45 else "Low"

    return sum(
        row.predicted_engagement == compute_label(row) for row in predictions
    ) / len(predictions)
