"""Byte-level BPE encoding and decoding of a corpus, with token ids that match tiktoken.

Merges are applied to distinct words rather than whole texts. Spark counts words across the corpus
and encodes the frequent ones once, into a size-bounded lexicon that is broadcast. Rare words are
batch-encoded within each chunk of texts, so the texts are never shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, length, log2

from playlens.llm.arrays import (
    to_list_array,
    iter_chunk_slices,
    lengths_to_offsets,
    iter_row_chunks,
    iter_text_chunks,
)
from playlens.llm.merges import Vocabulary
from playlens.llm.rows import limit_batch_bytes, text_or_empty
from playlens.sources.scratch import cached

# The pre-tokenization pattern used by GPT-2 and similar vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_LEXICON_WORDS = 250_000
MAX_LEXICON_WORD_BYTES = 32
REPLAY_BYTES = 10 << 20


def _make_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer. Workers are processes, so releasing the GIL per match won't help."""
    return partial(regex.compile(pattern).findall, concurrent=False)


def count_words(docs: DataFrame, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Count the `occurrences` of each UTF-8 encoded `word` in the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _make_splitter(pattern)
        for chunk in iter_row_chunks(batches, REPLAY_BYTES):
            counts: Counter[str] = Counter()
            for text in chunk["text"]:
                counts.update(split(text.as_py()))
            words = pa.array(list(counts), pa.binary())
            yield pa.record_batch(
                {"word": words, "n": pa.array(counts.values(), pa.int64())}
            )

    limit_batch_bytes(docs)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word binary, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("occurrences"))


def _build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str, max_words: int
) -> pa.Table:
    """Build a token id lookup table for up to `max_words` of the most frequent short words."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"word": batch["word"], "ids": vocabulary.spell(batch["word"])}
            )

    is_candidate = (col("occurrences") > 1) & (length("word") <= MAX_LEXICON_WORD_BYTES)
    tier = floor(4 * log2("occurrences")).alias("tier")
    with cached(
        count_words(docs, pattern).filter(is_candidate).select("word", tier)
    ) as words:
        tier_sizes = sorted(words.groupBy("tier").count().collect(), reverse=True)
        running_totals = accumulate(size for _, size in tier_sizes)
        tiers = [
            tier
            for (tier, _), total in zip(tier_sizes, running_totals)
            if total <= max_words
        ]
        frequent_words = (
            words.filter(col("tier").isin(tiers)).select("word").hint("rebalance")
        )
        return frequent_words.mapInArrow(
            encode_words, "word binary, ids array<int>"
        ).toArrow()


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: pa.Table, pattern: str
) -> Iterator[pa.ListArray]:
    split = _make_splitter(pattern)
    word_to_id: dict[str, int] = defaultdict(count().__next__)
    get_word_id = word_to_id.__getitem__
    doc_word_ids = [
        np.fromiter(map(get_word_id, split(text.as_py())), np.int32) for text in texts
    ]

    words = pa.array(list(word_to_id), pa.binary())
    encoding_indices = (
        pc.index_in(words, lexicon["word"]).fill_null(-1).to_numpy().copy()
    )
    misses = np.flatnonzero(encoding_indices < 0)
    encoding_indices[misses] = len(lexicon) + np.arange(len(misses))
    encodings = pa.concat_arrays(
        [*lexicon["ids"].chunks, vocabulary.spell(words.take(misses))]
    )

    for chunk in iter_chunk_slices(texts):
        encoded_words = encodings.take(
            encoding_indices[np.concatenate(doc_word_ids[chunk])]
        )
        doc_offsets = lengths_to_offsets(
            np.array([len(ids) for ids in doc_word_ids[chunk]])
        )
        yield to_list_array(
            encoded_words.offsets.to_numpy()[doc_offsets], encoded_words.flatten()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Add `token_ids`, the encoding of each full text. Special tokens are treated as plain text.

    Each match of `pattern`, which must have no capturing groups, is encoded independently. With
    `round_trip`, the ids are also decoded in the same pass into the binary column `decoded`.
    `lexicon_words` only affects performance.

    Null text is treated as empty and yields no tokens. Token ids depend only on the row's text, so
    document ids may be null or duplicated. Empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    lexicon = sc.broadcast(_build_lexicon(docs, vocabulary, pattern, lexicon_words))
    fields = {"token_ids": "array<int>"} | ({"decoded": "binary"} if round_trip else {})

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, REPLAY_BYTES):
            for ids in _encode(texts, vocabulary, lexicon.value, pattern):
                results = [ids, vocabulary.join(ids)] if round_trip else [ids]
                yield pa.StructArray.from_arrays(results, list(fields))

    result = encode_udf(text_or_empty())
    return docs.withColumns({name: result[name] for name in fields})


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`; null for null input or unknown ids."""

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return vocabulary.join(ids)

    return encoded_docs.withColumn("decoded", decode_udf("token_ids"))
