"""Test language identification on three synthetic languages."""

import numpy as np
import pytest

from playlens.llm.language import (
    LanguageSettings,
    Ngrams,
    compute_document_frequencies,
    fit_language_model,
    identify_language,
    filter_by_language_confidence,
)
from playlens.llm.training import bounded_sample
from playlens.operators.frames import create_local_frame
from tests.llm.corpus import (
    collect_ordered_by_id,
    collect_and_check_passthrough,
    documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)

ALPHABETS = {"aa": "aeiotnsrk", "bb": "aeiotnslé", "cc": "aeuotnsmß"}


def make_labelled_texts(spark, rows):
    return create_local_frame(spark, rows, {"text": "string", "lang": "string"})


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (random_text(3 + seed % 30, seed, alphabet), language)
        for language, alphabet in ALPHABETS.items()
        for seed in range(100)
    ]
    edge_case_rows = [(None, "xx"), ("1234", "xx"), ("unlabelled", None), rows[0]]
    return with_clashing_columns(make_labelled_texts(spark, rows + edge_case_rows))


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_sparse_model_classifies_unseen_texts(spark, model):
    texts = [
        random_text(12, seed, alphabet)
        for alphabet in ALPHABETS.values()
        for seed in range(500, 520)
    ]
    predictions = collect_ordered_by_id(
        identify_language(make_numbered_documents(spark, texts), model), "lang_pred"
    )
    assert predictions == [language for language in ALPHABETS for _ in range(20)]
    assert model.languages == tuple(ALPHABETS)
    assert model.temperature != 1
    assert 0 < np.count_nonzero(model.weights) < model.weights.size


def test_stronger_l1_penalty_increases_sparsity(examples, model):
    sparser_model = fit_language_model(examples, LanguageSettings(l1=1.0))
    assert (
        0
        < np.count_nonzero(sparser_model.weights)
        < np.count_nonzero(model.weights) / 4
    )


def test_fit_is_independent_of_partitioning(examples, model):
    assert np.array_equal(
        fit_language_model(examples.repartition(5)).weights, model.weights
    )


def test_ngram_and_document_frequencies_match_manual_counts(spark):
    ngrams = Ngrams(LanguageSettings(hash_bits=20))
    counts = ngrams.count(["Aba, ab", "", "b"])
    # Expected counts: a 3, b 2; " a" 2, ab 2, ba, "a ", "b "; " ab" 2, aba, "ba ", "ab ".
    assert counts.lengths.tolist() == [11, 0, 4]
    assert sorted(counts.values[:11]) == [1] * 6 + [2] * 4 + [3]
    frequencies = compute_document_frequencies(
        make_numbered_documents(spark, ["Aba, ab", "", "b"]), ngrams
    )
    assert np.bincount(frequencies)[1:].tolist() == [11, 2]


def test_bounded_sample_respects_row_limit(spark):
    df = spark.range(3000).selectExpr("string(id) AS text", "0 AS label")
    with bounded_sample(df, 100) as sample:
        assert 70 <= sample.rows.count() <= 100


def test_edge_case_rows(spark, model):
    mostly_cc_text = (
        random_text(200, 1, ALPHABETS["aa"])
        + " "
        + random_text(100_000, 2, ALPHABETS["cc"])
    )
    bb_text = random_text(20, 3, ALPHABETS["bb"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, bb_text),
        (4, bb_text),
        (4, bb_text),
    ]
    docs = documents(spark, [*rows, (5, mostly_cc_text), (6, "日本語")])
    docs = with_clashing_columns(docs, "score", "lang_pred")
    results = collect_and_check_passthrough(identify_language(docs, model))
    assert [row.lang_pred for row in results] == ["und"] * 3 + ["bb"] * 3 + ["cc", "aa"]
    assert [row.score for row in (*results[:3], results[-1])] == pytest.approx(
        [0, 0, 0, 1 / 3]
    )
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [None, 4, 4, 5]


def test_empty_tables(spark, model):
    assert identify_language(make_numbered_documents(spark, []), model).isEmpty()
    empty_model = fit_language_model(make_labelled_texts(spark, []))
    docs = make_numbered_documents(spark, ["text", "1"])
    assert collect_ordered_by_id(identify_language(docs, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_ordered_by_id(
        filter_by_language_confidence(docs, empty_model), "text"
    ) == ["text"]
