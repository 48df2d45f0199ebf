"""Tests for quotation linking. All chat turns are synthetic."""

from playlens.llm.quotations import link_quotations, build_transcripts
from playlens.operators.frames import create_local_frame
from tests.llm.corpus import random_text, with_clashing_columns

THREAD = [
    "Shall we meet on Monday morning?\nThe big room is free all day.",
    "Ann wrote:\n> shall we meet on\n>   Monday morning?\n\nMonday does not suit me at all.",
    "> The big room is free all day.\r\nIt has no projector, sadly.",
    "Then I will bring my own.",
    "> > Shall we meet on Monday morning?\n> Monday does not suit me at all.\nTuesday, then?",
    "Someone said:\n\n> Words that nobody here has written.\nIs 2 > 1?",
]


def make_messages(spark, rows):
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    return with_clashing_columns(
        create_local_frame(spark, rows, schema), "tree", "depth"
    )


def test_sorts_thread_in_reply_order_and_strips_quotes(spark):
    rows = [(1, 10 * i, "user", text) for i, text in enumerate(THREAD)]
    other_conversation_row = (2, 0, None, "Words that nobody here has written.")
    linked = link_quotations(
        make_messages(spark, [other_conversation_row, *reversed(rows)])
    )
    thread = sorted(linked.filter("conv_id = 1").collect())
    assert [(row.turn, row.reply_to_turn, row.depth, row.text) for row in thread] == [
        (0, None, 0, THREAD[0]),
        (10, 0, 1, "Monday does not suit me at all."),
        (40, 10, 2, "Tuesday, then?"),
        (50, 40, 3, "Is 2 > 1?"),
        (20, 0, 1, "It has no projector, sadly."),
        (30, 20, 2, "Then I will bring my own."),
    ]
    assert [row.position for row in thread] == list(range(6))
    assert thread[2].quoted == [(1, 10), (2, 0)]
    assert [(row.n_quoted, row.n_linked) for row in thread[2:4]] == [(2, 2), (1, 0)]

    parts = sorted(build_transcripts(linked, messages_per_part=4).collect())
    assert [part.turns for part in parts] == [[0, 10, 40, 50], [20, 30], [0]]
    assert [part.transcript for part in parts[1:]] == [
        "<|user|>\nIt has no projector, sadly.\n<|user|>\nThen I will bring my own.",
        "<|unknown|>\nWords that nobody here has written.",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(random_text(10, seed) for seed in range(10_000))
    last_line = long_text.rpartition("\n")[2]
    rows = [
        *[(None, 0, "user", None), (None, None, "user", "last"), (None, 1, None, "")],
        *[
            (1, 0, "b", "same turn"),
            (1, 0, "a", "> too early"),
            (1, 1, "a", "too early"),
        ],
        *[
            (2, 0, "a", long_text),
            (2, 1, "b", "x"),
            (2, 1, "b", "x"),
            (2, 2, "a", f">{last_line}"),
        ],
    ]
    linked = (
        link_quotations(make_messages(spark, rows))
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [
        (row.conv_id, row.turn, row.reply_to_turn, row.n_linked) for row in linked
    ] == [
        *[(None, 0, None, 0), (None, 1, 0, 0), (None, None, 1, 0)],
        *[(1, 0, None, 0), (1, 0, 0, 0), (1, 1, 0, 0)],
        *[(2, 0, None, 0), (2, 1, 0, 0), (2, 2, 0, 1)],
    ]
    expected_texts = ["", "", "last", "", "same turn", "too early", long_text, "x", ""]
    assert [row.text for row in linked] == expected_texts


def test_empty_table(spark):
    assert build_transcripts(link_quotations(make_messages(spark, []))).isEmpty()
