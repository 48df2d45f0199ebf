"""Reconstruct conversation threads from quoted replies and strip the quoted text.

Quoted lines start with one `>` per nesting level. Passages are normalised and hashed in full, by
line and by sentence, so truncated or rewrapped quotes still match their source. Only built-in
operations are used, and no step requires a whole conversation to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    floor,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    md5,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from playlens.llm.expressions import let
from playlens.llm.rows import text_or_empty
from playlens.llm.trees import depth_first_order
from playlens.operators.ordered import with_position
from playlens.sources.scratch import Materializer, materialize, scratch_tables

MIN_EXCERPT_CHARACTERS = 20
MESSAGES_PER_PART = 100

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)++"
_ATTRIBUTION_PATTERN = r"(?:wrote|writes|said|schrieb|écrit|escribió) ?:$"
_MESSAGE_KEYS = ["tree", "message"]
_NODE_KEYS = ["tree", "node"]


def _parse_lines(text: Column) -> Column:
    """Parse each line into its raw text (`written`), quote `level` and normalised `body`.

    An attribution such as "Ann wrote:" is treated as a blank line of the quote it introduces.
    """

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        body = trim(
            regexp_replace(
                regexp_replace(line, _QUOTE_PREFIX_PATTERN, ""), r"(?U)\s+", " "
            )
        )
        return struct(
            line.alias("written"), level.alias("level"), lower(body).alias("body")
        )

    def clear_attributions(lines: Column) -> Column:
        def clear_if_attribution(line: Column, i: Column) -> Column:
            next_line = get(
                lines, i + when(get(lines, i + 1)["body"] == "", 2).otherwise(1)
            )
            is_attribution = (next_line["level"] > line["level"]) & line["body"].rlike(
                _ATTRIBUTION_PATTERN
            )
            blank_line = line.withField("level", next_line["level"]).withField(
                "body", lit("")
            )
            return when(is_attribution, blank_line).otherwise(line)

        return transform(lines, clear_if_attribution)

    return let(transform(split(text, r"\r?\n"), parse_line), clear_attributions)


def _split_passages(lines: Column) -> Column:
    """Group consecutive non-blank lines with the same `level` into a tab-separated `passage`."""

    def add_delimiter(line: Column, i: Column) -> Column:
        prev_line = get(lines, i - 1)
        is_continuation = (prev_line["level"] == line["level"]) & (
            prev_line["body"] != ""
        )
        delimiter = when(is_continuation, "\t").otherwise(
            format_string("\n%d ", line["level"])
        )
        return when(line["body"] != "", concat(delimiter, line["body"]))

    def parse_passage(passage: Column) -> Column:
        level, body = (split(passage, " ", 2)[i] for i in (0, 1))
        return struct(level.cast("int").alias("level"), body.alias("passage"))

    passages = split(array_join(transform(lines, add_delimiter), ""), "\n")
    return transform(array_remove(passages, ""), parse_passage)


def _hash_excerpts(passage: Column) -> Column:
    """Return the hash and length of a passage and of each of its lines and sentences.

    Lines and sentences shorter than `MIN_EXCERPT_CHARACTERS` are skipped.
    """

    def hash_excerpt(excerpt: Column) -> Column:
        return struct(
            xxhash64(excerpt).alias("excerpt"), length(excerpt).alias("length")
        )

    def split_and_hash(unwrapped_text: Column) -> Column:
        excerpts = concat(split(passage, "\t"), split(unwrapped_text, "(?<=[.!?]) "))
        long_excerpts = F.filter(
            excerpts, lambda excerpt: length(excerpt) >= MIN_EXCERPT_CHARACTERS
        )
        return transform(
            array_union(array(unwrapped_text), long_excerpts), hash_excerpt
        )

    return let(replace(passage, lit("\t"), lit(" ")), split_and_hash)


def _parse_message(text: Column) -> Column:
    def build_message(lines: Column) -> Column:
        unquoted_text = array_join(
            F.filter(lines, lambda line: line["level"] == 0)["written"], "\n"
        )
        passages = transform(
            _split_passages(lines),
            lambda passage: struct(
                passage["level"].alias("level"),
                _hash_excerpts(passage["passage"]).alias("excerpts"),
            ),
        )
        return struct(
            btrim(unquoted_text, lit("\n")).alias("text"), passages.alias("passages")
        )

    return let(_parse_lines(text), build_message)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract unquoted `text` and hashed `passages`, with a `message` key that sorts by turn."""
    message_key = struct(
        isnull("turn").alias("lacks_turn"), "turn", "role", md5("text").alias("md5")
    )
    return messages.withColumn("text", text_or_empty()).select(
        struct("conv_id").alias("tree"),
        message_key.alias("message"),
        inline(array(_parse_message(col("text")))),
    )


def _assign_node_ids(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and use each one's position in its conversation as its `node` ID."""
    ranked = with_position(
        parsed.select(_MESSAGE_KEYS).distinct(), ["tree"], ["message"]
    )
    return ranked.withColumnsRenamed({"position": "node", "group_size": "size"})


def _find_quote_sources(
    parsed: DataFrame, nodes: DataFrame, store: Materializer
) -> DataFrame:
    """Find the earlier messages (`sources`) that each message quotes, most likely parent first."""
    deduplicated = parsed.select(*_MESSAGE_KEYS, "passages").distinct()
    node_passages = store(
        deduplicated.join(nodes, _MESSAGE_KEYS).select(
            *_NODE_KEYS, "message.turn", "passages"
        )
    )
    excerpts = node_passages.select(*_NODE_KEYS, "turn", posexplode("passages")).select(
        *_NODE_KEYS,
        "turn",
        col("pos").alias("passage"),
        "col.level",
        inline("col.excerpts"),
    )
    first_occurrences = store(
        excerpts.filter(col("level") == 0)
        .groupBy("tree", "excerpt")
        .agg(F.min("node").alias("source"), min_by("turn", "node").alias("source_turn"))
    )
    sort_key = struct("level", -col("length"), -col("source"), "source", "source_turn")
    return (
        excerpts.filter(col("level") > 0)
        .join(first_occurrences, ["tree", "excerpt"])
        .filter(col("source") < col("node"))
        .groupBy(*_NODE_KEYS, "level", "source", "source_turn")
        .agg(F.sum("length").alias("length"), collect_set("passage").alias("passages"))
        .groupBy(_NODE_KEYS)
        .agg(
            sort_array(collect_list(sort_key)).alias("sources"),
            size(array_distinct(flatten(collect_list("passages")))).alias("n_linked"),
        )
    )


def _resolve_parents(nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each message's `parent` and quoted sources."""
    quoted = transform(
        "sources",
        lambda source: struct(
            source["level"].alias("level"), source["source_turn"].alias("turn")
        ),
    )
    link_columns = {
        "parent": coalesce(col("sources")[0]["source"], col("node") - 1),
        "quoted": coalesce(quoted, array()),
        "n_linked": zeroifnull("n_linked"),
    }
    parents = nodes.select(*_NODE_KEYS, "message.turn").toDF(
        "tree", "parent", "reply_to_turn"
    )
    linked_messages = (
        nodes.join(sources, _NODE_KEYS, "left")
        .withColumns(link_columns)
        .drop("sources")
    )
    return linked_messages.join(parents, ["tree", "parent"], "left")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Thread messages (`conv_id`, `turn`, `role`, `text`) into reply order and strip quoted lines.

    A quote's source is the first earlier message in the conversation that contains it unquoted. A
    message's parent is the source of its outermost matched quote, with ties broken by the most
    quoted text, then by the latest source. Without a matched quote, the parent is the previous
    message. `position` is the depth-first index in the reply tree, and `depth` is the distance from
    the root. `reply_to_turn` is the parent's turn, `quoted` lists each source's level and turn, and
    `n_linked` counts how many of the `n_quoted` passages were matched to a source.

    Duplicate rows and extra columns are dropped. Null text is treated as empty, null roles are
    preserved, and messages with a null `conv_id` form one conversation. Null turns sort last, and
    ties on turn are broken by role, then text hash. Empty input returns an empty DataFrame.
    """
    with scratch_tables(messages.sparkSession) as store:
        parsed = store(_parse_messages(messages))
        nodes = store(_assign_node_ids(parsed))
        replies = store(
            _resolve_parents(nodes, _find_quote_sources(parsed, nodes, store))
        )
        dfs_order = depth_first_order(
            replies.select(*_NODE_KEYS, "size", "parent"), store
        )
        n_quoted = size(F.filter("passages.level", lambda level: level > 0)).alias(
            "n_quoted"
        )
        return materialize(
            replies.join(dfs_order, _NODE_KEYS)
            .join(
                parsed.select(*_MESSAGE_KEYS, "text", n_quoted).distinct(),
                _MESSAGE_KEYS,
            )
            .select(
                *("tree.conv_id", "position", "depth", "message.turn", "reply_to_turn"),
                *("message.role", "text", "quoted", "n_quoted", "n_linked"),
            )
        )


def build_transcripts(
    linked_messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate the output of `link_quotations` into one training `transcript` per conversation.

    Long conversations are split across rows numbered by `part`. `turns` lists the turns in
    transcript order. Each message has a `<|role|>` header, with `unknown` for a null role.
    """
    formatted_message = format_string(
        "<|%s|>\n%s", coalesce("role", lit("unknown")), "text"
    )
    sorted_messages = sort_array(
        collect_list(struct("position", "turn", formatted_message.alias("headed")))
    )
    part = floor(col("position") / messages_per_part).alias("part")
    return linked_messages.groupBy("conv_id", part).agg(
        sorted_messages["turn"].alias("turns"),
        F.sum("n_quoted").alias("n_quoted"),
        F.sum("n_linked").alias("n_linked"),
        array_join(sorted_messages["headed"], "\n").alias("transcript"),
    )
