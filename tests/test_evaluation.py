"""Tests for evaluation metrics on hand-computed cases and joins too large to materialize."""

import pytest
from pyspark.sql.functions import col, lit, when

from playlens.evaluation import auc, pairs, quality
from playlens.evaluation.stability import compute_stability
from playlens.operators.frames import create_local_frame
from playlens.schemas import PROBABILITY_COLUMNS

MATRIX_SCHEMA = {quality.MATRIX: "array<array<bigint>>"}


def test_metrics_for_known_confusion_matrix(spark):
    matrix = [[8, 0, 2], [0, 0, 5], [1, 0, 4]]
    metrics = quality.with_quality_metrics(
        create_local_frame(spark, [(matrix,)], MATRIX_SCHEMA)
    ).first()
    f1_high, f1_medium = 16 / 19, 8 / 16
    assert metrics.accuracy == metrics.recall_weighted == 12 / 20
    assert metrics.precision_weighted == pytest.approx((10 * 8 / 9 + 5 * 4 / 11) / 20)
    assert metrics.f1_weighted == pytest.approx((10 * f1_high + 5 * f1_medium) / 20)
    assert metrics.f1_macro == pytest.approx((f1_high + f1_medium) / 3)


# Confusion matrices for 1,033 test tracks, each followed by the accuracy, weighted precision,
# weighted F1 and macro F1 computed by scikit-learn.
SCIKIT_LEARN_SCORES = [
    (
        [[377, 0, 1], [0, 215, 9], [4, 1, 426]],
        0.985479187,
        0.985584838,
        0.985442619,
        0.984461358,
    ),
    (
        [[377, 0, 1], [0, 221, 3], [3, 2, 426]],
        0.991287512,
        0.991285110,
        0.991282147,
        0.991028104,
    ),
    (
        [[378, 0, 0], [0, 224, 0], [1, 0, 430]],
        0.999031946,
        0.999034500,
        0.999032023,
        0.999172519,
    ),
]


@pytest.mark.parametrize("case", SCIKIT_LEARN_SCORES)
def test_metrics_match_scikit_learn(spark, case):
    row = quality.with_quality_metrics(
        create_local_frame(spark, [case[:1]], MATRIX_SCHEMA)
    ).first()
    actual = row.accuracy, row.precision_weighted, row.f1_weighted, row.f1_macro
    assert actual == pytest.approx(case[1:], abs=1e-9)


def test_macro_f1_ignores_absent_classes(spark):
    matrices = [([[3, 0, 0], [0, 0, 0], [0, 0, 1]],), ([[0] * 3] * 3,), (None,)]
    metrics = quality.with_quality_metrics(
        create_local_frame(spark, matrices, MATRIX_SCHEMA)
    ).collect()
    assert [row.f1_macro for row in metrics] == [1.0, None, None]


def test_metrics_handle_skewed_join_key_with_forty_billion_pairs(spark):
    num_rows = 200_000
    label = when(col("id") % 4 == 0, "High").otherwise("Low")
    skewed_df = spark.range(num_rows).withColumn("track_uri", lit("hot"))
    truth_df = skewed_df.withColumn("actual_engagement", label)
    predictions_df = skewed_df.withColumns(
        {
            "model": lit("m"),
            "predicted_engagement": label,
            **dict.fromkeys(PROBABILITY_COLUMNS, col("id") / num_rows),
        }
    )
    matrices_df = quality.build_confusion_matrices(
        pairs.join_labels_aggregated(predictions_df, truth_df, ["model"]), ["model"]
    )
    metrics = quality.with_quality_metrics(matrices_df).first()
    assert (metrics.pair_count, metrics.accuracy) == (num_rows**2, 0.25**2 + 0.75**2)

    auc_row = auc.compute_exact_auc(
        auc.join_probabilities_with_labels(predictions_df, truth_df, "model"), "model"
    ).first()
    assert (auc_row.auc_high, auc_row.auc_low) == pytest.approx((0.5, 0.5))
    assert (auc_row.pair_count, auc_row.auc_medium, auc_row.auc_ovr) == (
        num_rows**2,
        None,
        None,
    )


def test_stability_assigns_remainder_to_last_chunk(spark):
    schema = {
        "model": "int",
        "at": "int",
        "track_uri": "string",
        "predicted_engagement": "string",
    }
    schema.update(dict.fromkeys(pairs.PAIR_WEIGHTS, "bigint"))
    # Each model has a single prediction (High) that matches its first three ground-truth labels.
    labeled_df = create_local_frame(
        spark, [(n, 0, "a", "High", 3, n - 3, 0) for n in (7, 8, 9)], schema
    )
    stability_df = compute_stability(labeled_df, "model", "at").select(
        "pair_count", "accuracy_1", "accuracy_2"
    )
    assert sorted(stability_df.collect()) == [
        (7, 1.0, 0.5),
        (8, 1.0, 0.5),
        (9, 1.0, 0.0),
    ]
