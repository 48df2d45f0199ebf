"""Test the named corpus queries on the sample tables against SQL or Python references."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlens.llm import queries
from tests.compare import assert_same_rows
from tests.llm.test_byte_pairs import make_tiktoken_encoder
from tests.llm.test_personal_data import REFERENCE_RULES, find_reference_spans
from tests.llm.test_repeats import brute_force_remove_repeats


def read(sample_dir, table):
    return pd.read_parquet(f"{sample_dir}/{table}.parquet")


def sha256_hex(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def hash_buckets(ids, num_buckets):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read(sample_dir, "documents").set_index("doc_id").text.to_dict()


@pytest.mark.parametrize("name", ["nearest_embeddings", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_reference_sql(name))
        actual = getattr(queries, name)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


def test_detects_all_verbatim_leaks_with_few_extra_matches(spark, sample_dir, texts):
    benchmark_items = read(sample_dir, "benchmark").text
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    contaminated = (
        queries.benchmark_leaks(spark, sample_dir).where("contaminated").toPandas()
    )
    assert verbatim_ids and verbatim_ids <= set(contaminated.doc_id)
    assert len(contaminated) <= 1.2 * len(verbatim_ids)


def test_repeated_substrings(spark, sample_dir, texts):
    results = brute_force_remove_repeats(list(texts.values()), 400)
    expected = []
    for doc_id, text in texts.items():
        (spans, kept_bytes), num_bytes = results[text], len(text.encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                sha256_hex(kept_bytes),
            )
        )
    assert_same_rows(queries.repeated_substrings(spark, sample_dir).collect(), expected)


def test_toxicity_error_rates_on_held_out_set(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert scored.held_out.equals(hash_buckets(scored.doc_id, 3) == 1)
    held_out = scored[scored.held_out].merge(read(sample_dir, "labels"))
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.7


def test_removes_duplicate_lines_and_retains_most_distinct_lines(
    spark, sample_dir, texts
):
    deduplicated_texts = queries.deduplicated_lines(spark, sample_dir).toPandas().text
    output_lines = [
        line
        for text in deduplicated_texts
        for line in text.split("\n")
        if any(map(str.isalnum, line))
    ]
    distinct_lines = {line for text in texts.values() for line in text.split("\n")}
    assert (
        len(output_lines)
        == len(set(output_lines) & distinct_lines)
        >= 0.95 * len(distinct_lines)
    )


def test_personal_data_report(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, sha256_hex(",".join("%s:%d:%d" % span for span in spans)))
        )
    report = queries.personal_data_report(spark, sample_dir).drop("spans")
    assert_same_rows(report.collect(), expected)


def test_language_accuracy_on_held_out_set(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).toPandas()
    assert predictions.held_out.equals(hash_buckets(predictions.doc_id, 5) == 0)
    held_out = predictions[predictions.held_out].merge(read(sample_dir, "documents"))
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99


def test_token_round_trip(spark, sample_dir, texts):
    encode = make_tiktoken_encoder(queries.load_multilingual_vocabulary())
    expected = []
    for doc_id, text in texts.items():
        token_ids = encode(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(",".join(map(str, token_ids))),
                sha256_hex(text),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, sample_dir).collect(), expected)


def test_conversations_without_quotes_preserve_turn_order(spark, sample_dir):
    turns = (
        read(sample_dir, "conversations").sort_values("turn").groupby("conv_id").turn
    )
    actual = (
        queries.chat_transcripts(spark, sample_dir).select("conv_id", "turns").collect()
    )
    assert (
        dict(actual)
        == turns.agg(lambda turn_numbers: ",".join(map(str, turn_numbers))).to_dict()
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_leaks, queries.personal_data_report]
)
def test_physical_plan_has_no_python_udfs(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_handles_all_null_tables(spark, sample_dir, tmp_path):
    for table in ("documents", "embeddings", "benchmark", "labels", "conversations"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}, {}], schema), tmp_path / f"{table}.parquet"
        )
    empty_hash = sha256_hex("")
    expected = {
        queries.benchmark_leaks: [(None, False, "", 0, False)] * 2,
        queries.nearest_embeddings: [],
        queries.repeated_substrings: [(None, 0, 0, 0, empty_hash)] * 2,
        queries.toxicity_scores: [(None, False, 0.5, 0)] * 2,
        queries.deduplicated_lines: [(None, 0, None)] * 2,
        queries.personal_data_report: [(None, 0, 0, 0, 0, empty_hash, "")] * 2,
        queries.document_languages: [(None, False, "und", 0.0)] * 2,
        queries.near_duplicate_groups: [(None, 0, None, True)] * 2,
        queries.token_round_trip: [(None, 0, empty_hash, empty_hash)] * 2,
        queries.chat_transcripts: [(None, 0, "null", 0, 0, "<|unknown|>\n")],
    }
    with ThreadPoolExecutor(4) as pool:
        actual = pool.map(lambda query: query(spark, str(tmp_path)).collect(), expected)
        assert list(actual) == list(expected.values())
