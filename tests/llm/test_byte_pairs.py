"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken

from playlens.llm import byte_pairs
from playlens.llm.merges import Vocabulary
from playlens.llm.queries import load_multilingual_vocabulary
from playlens.operators.frames import create_local_frame
from tests.llm.corpus import (
    collect_ordered_by_id,
    collect_and_check_passthrough,
    documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": byte_pairs.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.mark.parametrize("lexicon_words", [0, 50, 10_000])
def test_token_ids_match_tiktoken_for_any_lexicon_size(
    spark, vocabulary, lexicon_words
):
    fragments = [
        *(
            "the",
            " theory",
            "'ll",
            "'S",
            "aaaaaaa",
            "2024",
            "über",
            "日本語",
            "Привет",
            "😀",
            "e\u0301",
        ),
        *("<|endoftext|>", "...", "\r\n", *"   \n\t\0\x1c\x85\u00a0\u2003\ufeff"),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(300)]
    encoded_df = byte_pairs.encode(
        make_numbered_documents(spark, texts), vocabulary, lexicon_words=lexicon_words
    )
    rows = sorted(byte_pairs.decode(encoded_df, vocabulary).collect())
    assert [row.token_ids for row in rows] == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )
    assert [row.decoded.decode() for row in rows] == texts


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_any_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = [
        bytes(token)
        for length in (2, 3, 4, 5)
        for token in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 35)
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    words = ["".join(rng.choices("ab", k=rng.randint(1, 20))) for _ in range(200)]
    token_ids = vocabulary.spell(pa.array(words, pa.binary())).to_pylist()
    assert token_ids == list(map(make_tiktoken_encoder(vocabulary), words))


def test_edge_case_rows(spark, vocabulary):
    rows = [(1, None), (2, ""), (None, "a b"), (3, "a b"), (3, "a b")]
    rows += [(4, random_text(50_000, seed=1)), (5, "ab" * 5_000), (6, " " * 5_000)]
    docs = with_clashing_columns(documents(spark, rows), "token_ids")
    results = collect_and_check_passthrough(
        byte_pairs.encode(docs, vocabulary, round_trip=True)
    )
    texts = [text or "" for _, text in rows]
    assert [row.token_ids for row in results] == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )
    assert [row.decoded.decode() for row in results] == texts


def test_empty_and_null_only_tables(spark, vocabulary):
    assert byte_pairs.encode(make_numbered_documents(spark, []), vocabulary).isEmpty()
    assert collect_ordered_by_id(
        byte_pairs.encode(make_numbered_documents(spark, [None]), vocabulary),
        "token_ids",
    ) == [[]]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate([None, [], [-1], [0, 60_000], [None]])
    encoded_df = create_local_frame(
        spark, rows, {"doc_id": "bigint", "token_ids": "array<int>"}
    )
    assert collect_ordered_by_id(
        byte_pairs.decode(encoded_df, vocabulary), "decoded"
    ) == [None, b"", None, None, None]
