"""Tests for toxicity scoring. Nonsense words stand in for insults and group names."""

import pytest

from playlens.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from playlens.operators.frames import create_local_frame
from tests.llm.corpus import (
    collect_ordered_by_id,
    collect_and_check_passthrough,
    documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)


def labels(spark, rows):
    return create_local_frame(spark, rows, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def insult_model(spark):
    texts = [
        random_text(20, seed) + (" blorp" if seed % 5 == 0 else "")
        for seed in range(200)
    ]
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(200)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (999, 1), (200, 0), (201, 0)]
    docs = with_clashing_columns(
        make_numbered_documents(spark, [*texts, None, ""]), "toxic"
    )
    return fit_toxicity_model(
        docs.union(docs), labels(spark, label_rows + edge_case_labels)
    )


@pytest.mark.parametrize(("factors", "learnt"), [(8, True), (0, False)])
def test_learning_insult_group_interactions_requires_latent_factors(
    spark, factors, learnt
):
    pairs = [
        (insult, group)
        for insult in ("blorp", "snarf")
        for group in ("zeebs", "quolls")
    ]
    texts = [" ".join([*pairs[seed % 4], random_text(4, seed)]) for seed in range(440)]
    toxic = [int(seed % 4 in (0, 3)) for seed in range(440)]
    docs = make_numbered_documents(spark, texts)
    train_labels = labels(spark, enumerate(toxic[:400]))
    model = fit_toxicity_model(docs, train_labels, ToxicitySettings(factors=factors))
    held_out_scores = collect_ordered_by_id(score_toxicity(docs, model), "score")[400:]
    assert ([int(score >= 0.7) for score in held_out_scores] == toxic[400:]) == learnt


def test_handles_edge_case_rows(spark, insult_model):
    long_text = random_text(100_000, seed=1000)
    rows = [
        (1, None),
        (2, ""),
        (None, "BLORP!"),
        (3, "blorp"),
        (3, "blorp"),
        (4, long_text),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, f"{long_text} blorp")]), "score"
    )
    scored = collect_and_check_passthrough(score_toxicity(docs, insult_model))
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score >= 0.7 for row in scored] == [
        False,
        False,
        True,
        True,
        True,
        False,
        True,
    ]
    assert scored[0].score == scored[1].score


def test_empty_tables(spark, insult_model):
    assert score_toxicity(make_numbered_documents(spark, []), insult_model).isEmpty()
    docs = make_numbered_documents(spark, ["blorp"])
    untrained_model = fit_toxicity_model(docs, labels(spark, []))
    assert collect_ordered_by_id(score_toxicity(docs, untrained_model), "score") == [
        0.5
    ]
