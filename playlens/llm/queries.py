"""Named corpus queries. Each applies one operator to a full table in a data directory."""

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from playlens.llm import byte_pairs
from playlens.llm.decontamination import flag_contaminated
from playlens.llm.language import fit_language_model, identify_language
from playlens.llm.lines import remove_repeated_lines
from playlens.llm.merges import Vocabulary
from playlens.llm.near_duplicates import MinHashSettings, find_near_duplicates
from playlens.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from playlens.llm.quotations import link_quotations, build_transcripts
from playlens.llm.repeats import remove_repeats
from playlens.llm.top_k import quantize, top_k
from playlens.llm.toxicity import fit_toxicity_model, score_toxicity
from playlens.operators.frames import ensure_min_partitions

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(table(spark, data_dir, "documents"))


def load_multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token vocabulary from `folder`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.read(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def get_reference_sql(name: str) -> str:
    """Return the straightforward DuckDB SQL reference implementation of the named query."""
    return (resources.files("playlens.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the ID string's CRC-32 modulo `n_folds` is `fold`; null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, verbatim or with changed numbers, names or units."""
    flagged_docs = flag_contaminated(
        documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return flagged_docs.select(
        "doc_id",
        "contaminated",
        array_join(col("item_ids").cast("array<string>"), ",").alias("item_ids"),
        "matched_tokens",
        "reparameterised",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, excluding itself.

    Embeddings are quantized in steps of 1/256.
    """
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(query_vectors, vectors, k=5)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and report counts and a digest for each document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = documents(spark, data_dir)
    is_held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_docs = score_toxicity(docs, model)
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(documents(spark, data_dir)).select(
        "doc_id",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        col("kept_text").alias("text"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the base recognizers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = documents(spark, data_dir)
    is_held_out = in_fold(0, 5)
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and an 80% Jaccard threshold."""
    clustered_docs = find_near_duplicates(
        documents(spark, data_dir), MinHashSettings(shingle_words=4)
    )
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "kept")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded bytes."""
    docs = documents(spark, data_dir)
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return byte_pairs.encode(
        docs, load_multilingual_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def transcript_report(messages: DataFrame) -> DataFrame:
    """Build transcripts from messages, formatting the turn order as a comma-separated string."""
    turns_csv = array_join(col("turns").cast("array<string>"), ",", "null")
    return build_transcripts(link_quotations(messages)).withColumn("turns", turns_csv)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as a transcript in reply order, with quoted passages removed."""
    return transcript_report(table(spark, data_dir, "conversations"))
