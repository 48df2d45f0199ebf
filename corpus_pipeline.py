"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

    spark-submit --py-files playlens.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains `documents.parquet` (doc_id, text, lang, source, n_chars) and `benchmark.parquet`
(item_id, text), and TOKENIZER_DIR points to the vocabulary directory. Each stage processes the full
output of the previous stage, without sampling or truncation. Extra columns, regardless of name,
pass through all stages except the last. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from playlens.llm import byte_pairs
from playlens.llm.decontamination import drop_contaminated
from playlens.llm.language import fit_language_model, filter_by_language_confidence
from playlens.llm.lines import drop_repeated_lines
from playlens.llm.near_duplicates import drop_near_duplicates
from playlens.llm.queries import documents, load_multilingual_vocabulary, table
from playlens.llm.rows import bytes_or_empty
from playlens.session import session_builder
from playlens.sources.scratch import scratch_tables, materialize_as_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from `lang`.

    Documents with a null `lang` are classified like any other. Duplicate rows are preserved.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and recompute `n_chars`.

    Documents that lose all their words are dropped. Null and empty texts are unchanged, null ids
    sort last, and rows with the same id and text get the same result.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of 5-word shingles).

    Rows with the same id and text are deduplicated. Null texts and texts without words are not
    clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, even with different numbers, names or units.

    Null and empty texts are kept, ids may be null, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its `token_ids` and a round-trip decoding check.

    Null text is treated as empty. Null ids and duplicate rows pass through.
    """
    return byte_pairs.encode(
        docs, load_multilingual_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == bytes_or_empty()).alias("decodes_exactly"),
        "token_ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = documents(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in filter_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize_as_parquet(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = session_builder("playlens-corpus").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
