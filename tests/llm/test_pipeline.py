"""End-to-end pipeline tests on a synthetic corpus with records for each stage to remove."""

import corpus_pipeline
from playlens.llm.queries import load_multilingual_vocabulary
from playlens.operators.frames import create_local_frame
from playlens.sources.scratch import materialize_as_parquet
from tests.llm.corpus import (
    collect_and_check_passthrough,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_byte_pairs import make_tiktoken_encoder

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def write_folder(spark, data_dir, rows, benchmark_texts):
    docs = with_clashing_columns(
        create_local_frame(spark, rows, DOCUMENTS), "score", "kept"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_local_frame(
        spark, enumerate(benchmark_texts), {"item_id": "bigint", "text": "string"}
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    first, second, third, fourth, fifth, benchmark_text = (
        random_text(60, seed) for seed in range(6)
    )
    texts = [
        *[
            (0, first),
            (1, None),
            (2, ""),
            (3, "12345"),
            (4, first),
            (5, f"{first}\n{second}"),
        ],
        *[
            (6, first.replace(" ", "\n")),
            (7, f"{third} {benchmark_text}"),
            (8, fourth),
            (8, fourth),
        ],
        *[(9, random_text(30_000, seed=9)), (None, fifth)],
    ]
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None) for doc_id, text in texts
    ]
    data_dir = write_folder(spark, tmp_path, rows, [benchmark_text])
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        "0 4 5 6 7 8 8 9 None",
        "0 5 6 7 8 8 9 None",
        "0 5 7 8 9 None",
        "0 5 8 9 None",
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert (
            sorted(str(row.doc_id) for row in collect_and_check_passthrough(docs))
            == expected_ids.split()
        )
    assert docs.filter("n_chars <=> length(text)").count() == 5

    encoded = {
        row.doc_id: row
        for row in corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    }
    assert len(encoded) == 5 and all(row.decodes_exactly for row in encoded.values())
    assert encoded[5].token_ids == make_tiktoken_encoder(
        load_multilingual_vocabulary()
    )(second)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).isEmpty()
