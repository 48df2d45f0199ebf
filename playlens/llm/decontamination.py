"""Detect benchmark contamination in a corpus, including changed numbers, names or units.

Documents and benchmark items are converted to templates and joined on sliding-window hashes.
Matches with the same offset between a document and an item form an alignment, which is accepted if
the document fills the item's slots consistently. Windows that consist mostly of slots are joined
on their literal words instead. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from playlens.llm.expressions import let
from playlens.llm.rows import join_results, unique_column_name, row_key, text_or_empty
from playlens.llm.templates import NAME, is_slot, parse_template
from playlens.operators.skew import broadcast_if_small
from playlens.sources.scratch import materialize


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    Each window has `window` tokens; a shorter item forms a single window. A window with fewer than
    `min_plain_words` non-slot words is too generic to match as a template, so it is matched
    literally, ignoring case. An alignment is accepted if its fraction of consistent slots is at
    least `min_consistency`. Together, the accepted alignments must cover `min_tokens` of the item's
    tokens or a `min_share` fraction of them, whichever is smaller.
    Benchmark window rows have a fixed size and are broadcast if there are at most
    `max_broadcast_windows`; otherwise both sides of the join are shuffled.
    """

    window: int = 8
    min_plain_words: int = 3
    min_consistency: float = 0.9
    min_tokens: int = 13
    min_share: float = 0.75
    max_broadcast_windows: int = 500_000


def _explode_tokens(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per token, keeping the parsed arrays of the full text on each row."""
    parsed_df = df.select(*key_cols, inline(array(parse_template(col("text")))))
    # Use the outer variant: with `posexplode`, Spark adds a filter that parses each text again.
    return parsed_df.select("*", posexplode_outer("template").alias("place", "token"))


def _window_hash(width: int, literal: bool) -> Column:
    array_col = "words" if literal else "template"
    tokens = (get(array_col, col("place") + offset) for offset in range(width))
    return xxhash64(lit(literal), *tokens)


def _slice_window(array_col: str, settings: DecontaminationSettings) -> Column:
    return F.slice(array_col, col("place") + 1, settings.window)


def _build_benchmark_windows(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Build hashed windows for each item, both as written and lowercased (no name slots)."""
    items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    case_variants = items.select(
        struct("item_id", xxhash64("text").alias("digest")).alias("item"),
        posexplode(array_distinct(array("text", lower("text")))).alias(
            "spelling", "text"
        ),
    )
    num_tokens = size("template")
    template = _slice_window("template", settings)
    num_plain_words = size(F.filter(template, lambda token: ~is_slot(token)))
    expected = zip_with(
        template,
        _slice_window("words", settings),
        lambda token, word: struct(
            when(is_slot(token), token).alias("slot"), xxhash64(word).alias("value")
        ),
    )
    return (
        _explode_tokens(case_variants, "item", "spelling")
        .filter(col("place") <= greatest(num_tokens - settings.window, lit(0)))
        .withColumn("literal", num_plain_words < settings.min_plain_words)
        .select(
            when(col("literal"), _window_hash(settings.window, literal=True))
            .otherwise(_window_hash(settings.window, literal=False))
            .alias("window"),
            "literal",
            "item",
            "spelling",
            num_tokens.alias("item_tokens"),
            col("place").alias("item_place"),
            expected.alias("expected"),
        )
    )


def _build_document_windows(
    docs: DataFrame,
    specs: Sequence[tuple[int, bool]],
    settings: DecontaminationSettings,
) -> DataFrame:
    """Build one hashed window per token position for each `(width, literal)` pair in `specs`."""
    tokens_df = _explode_tokens(
        docs.select(row_key(), text_or_empty().alias("text")), "row"
    )
    hashes = explode(array(*(_window_hash(width, literal) for width, literal in specs)))
    return tokens_df.withColumn("window", hashes).select(
        "row", "place", "window", _slice_window("words", settings).alias("found")
    )


def _slot_consistency(slots: Column) -> Column:
    """Return the fraction of slots whose values are consistent with earlier slots.

    A value repeated in the item must also be repeated in the document, and two distinct names in
    the item must not map to the same value.
    """

    def ratio(expected: Column, actual: Column) -> Column:
        def is_consistent(slot: Column) -> Column:
            same_value = (
                actual[array_position(expected, slot["expected"]) - 1] == slot["found"]
            )
            is_distinct = (
                expected[array_position(actual, slot["found"]) - 1] == slot["expected"]
            )
            return same_value & (is_distinct | (slot["slot"] != NAME))

        num_consistent = size(F.filter(slots, is_consistent))
        return coalesce(try_divide(num_consistent, size(slots)), lit(1.0))

    return let(
        slots["expected"], lambda exp: let(slots["found"], lambda act: ratio(exp, act))
    )


def _align_matches(matches: DataFrame) -> DataFrame:
    """Collect aligned tokens per document, item and offset, bounded by the item's token count."""
    tokens = transform(
        "expected",
        lambda expected, i: struct(
            (col("item_place") + i).alias("item_place"),
            expected["slot"].alias("slot"),
            expected["value"].alias("expected"),
            xxhash64(get("found", i)).alias("found"),
        ),
    )
    offset = (col("place") - col("item_place")).alias("shift")
    return (
        matches.withColumn("token", explode_outer(tokens))
        .groupBy("row", "item", "item_tokens", "spelling", offset)
        .agg(sort_array(collect_set("token")).alias("tokens"))
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    benchmark_windows = materialize(_build_benchmark_windows(benchmark, settings))
    counts = benchmark_windows.groupBy(size("expected"), "literal").count().collect()
    if sum(count for _, _, count in counts) <= settings.max_broadcast_windows:
        benchmark_windows = broadcast(benchmark_windows)
    specs = sorted((width, literal) for width, literal, _ in counts) or [
        (settings.window, False)
    ]
    matches = _build_document_windows(docs, specs, settings).join(
        benchmark_windows, "window"
    )

    slots = F.filter("tokens", lambda token: token["slot"].isNotNull())
    required_tokens = least(
        lit(settings.min_tokens), col("item_tokens") * settings.min_share
    )
    return (
        _align_matches(matches)
        .filter(let(slots, _slot_consistency) >= settings.min_consistency)
        .select("row", "item", "item_tokens", inline("tokens"))
        .groupBy("row", "item", "item_tokens")
        .agg(
            size(collect_set("item_place")).alias("matched_tokens"),
            F.max(col("expected") != col("found")).alias("reparameterised"),
        )
        .filter(col("matched_tokens") >= required_tokens)
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add contamination columns to `docs`, given a benchmark with `item_id` and `text` columns.

    `contaminated` is true if the document matches any item, `item_ids` lists the matched items,
    `matched_tokens` is the total number of their tokens covered, and `reparameterised` is true if
    any slot value differs from the item's.

    Null and empty texts never match, on either side, and an empty benchmark flags no documents.
    Items are deduplicated by text, keeping the smallest id; an item with a null id is matched but
    omitted from `item_ids`. Each document is evaluated on its full text regardless of its id, and
    duplicate rows each get a result.
    """
    results_df = (
        _match_benchmark_items(docs, benchmark, settings)
        .groupBy("row")
        .agg(
            sort_array(collect_set("item.item_id")).alias("item_ids"),
            F.sum("matched_tokens").alias("matched_tokens"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    return join_results(
        docs,
        results_df,
        lambda result: {
            "contaminated": result.isNotNull(),
            "item_ids": coalesce(result["item_ids"], array()),
            "matched_tokens": coalesce(result["matched_tokens"], lit(0)),
            "reparameterised": coalesce(result["reparameterised"], lit(False)),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the rows that `flag_contaminated` would not flag, unchanged."""
    key = unique_column_name(docs, "row")
    flagged = materialize(
        _match_benchmark_items(docs, benchmark, settings).select(col("row").alias(key))
    )
    return (
        docs.withColumn(key, row_key())
        .join(broadcast_if_small(flagged), key, "anti")
        .drop(key)
    )
