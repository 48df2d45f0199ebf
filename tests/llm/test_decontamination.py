"""Test benchmark decontamination. All questions are synthetic."""

import pytest

from playlens.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    flag_contaminated,
)
from playlens.operators.frames import create_local_frame
from tests.llm.corpus import (
    collect_ordered_by_id,
    collect_and_check_passthrough,
    documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)

TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {5} to work. "
    "How much farther than {6} does {7} walk in the morning?"
)
QUESTION = TEMPLATE.format("Tom", "Anna", 3, 5, "km", "km", "Tom", "Anna")
PASSAGE = random_text(40, seed=1)


def make_benchmark(spark, *items):
    return create_local_frame(spark, items, {"item_id": "bigint", "text": "string"})


def embedded(text):
    return f"{random_text(30, seed=2)}. {text}\n{random_text(30, seed=3)}"


@pytest.mark.parametrize("max_broadcast_windows", [0, 1000])
def test_flags_reformatted_and_reparameterised_questions(spark, max_broadcast_windows):
    texts = [
        QUESTION,
        QUESTION.lower(),
        QUESTION.upper().replace(" ", " ,\n"),
        TEMPLATE.format(
            "Zoë", "Ravi", "1,200.5", "seven", "miles", "miles", "Zoë", "Ravi"
        ),
        TEMPLATE.format("Ida", "Max", 4, 4, "feet", "feet", "Ida", "Max"),
    ]
    settings = DecontaminationSettings(max_broadcast_windows=max_broadcast_windows)
    benchmark_df = make_benchmark(spark, (7, QUESTION), (8, PASSAGE))
    results = sorted(
        flag_contaminated(
            make_numbered_documents(spark, map(embedded, texts)), benchmark_df, settings
        ).collect()
    )
    assert [row.item_ids for row in results] == [[7]] * 5
    assert [row.reparameterised for row in results] == [False, False, False, True, True]
    assert {row.matched_tokens for row in results} == {len(QUESTION.split())}


def test_inconsistent_slot_values_are_not_flagged_by_default(spark):
    texts = [
        TEMPLATE.format("Ida", "Max", 4, 6, "km", "km", "Max", "Ida"),
        TEMPLATE.format("Ida", "Ida", 4, 6, "km", "km", "Ida", "Ida"),
        TEMPLATE.format("Ida", "Max", 4, 6, "km", "miles", "Ida", "Max"),
    ]
    docs = make_numbered_documents(spark, texts)
    benchmark_df = make_benchmark(spark, (7, QUESTION))
    assert (
        collect_ordered_by_id(flag_contaminated(docs, benchmark_df), "contaminated")
        == [False] * 3
    )
    lenient_settings = DecontaminationSettings(min_consistency=0)
    assert (
        collect_ordered_by_id(
            flag_contaminated(docs, benchmark_df, lenient_settings), "contaminated"
        )
        == [True] * 3
    )


def test_match_requires_minimum_token_overlap(spark):
    passage = PASSAGE.split()
    excerpts = [
        passage[5:17],
        passage[5:18],
        [*passage[:10], "inserted", *passage[10:20]],
    ]
    docs = make_numbered_documents(
        spark, [embedded(" ".join(excerpt)) for excerpt in excerpts]
    )
    assert collect_ordered_by_id(
        flag_contaminated(docs, make_benchmark(spark, (1, PASSAGE))), "matched_tokens"
    ) == [0, 13, 20]


def test_short_items_require_full_match(spark):
    benchmark_df = make_benchmark(
        spark, (1, "What is the capital of Peru?"), (2, "Add 3 and 4")
    )
    texts = [
        "So, what is the capital of Chad, then?",
        "What is the capital city?",
        "Add 3 and 4",
    ]
    assert collect_ordered_by_id(
        flag_contaminated(make_numbered_documents(spark, texts), benchmark_df),
        "item_ids",
    ) == [[1], [], [2]]


@pytest.mark.parametrize("max_broadcast_windows", [0, 1000])
def test_copies_of_slot_heavy_items_match_all_tokens(spark, max_broadcast_windows):
    questions = [
        "Find the median of 12, 7, 45, 3, 88, 19, 64, 5, 23, 91, 38, 2",
        "What is 17 * 23 + 5?",
        "Who wrote Hamlet?",
    ]
    clean_texts = [" ".join(map(str, range(20))), "What is 1, 2, 3?", "Who wrote Emma?"]
    docs = make_numbered_documents(
        spark, map(embedded, [*questions, *map(str.upper, questions), *clean_texts])
    )
    settings = DecontaminationSettings(max_broadcast_windows=max_broadcast_windows)
    results = sorted(
        flag_contaminated(
            docs, make_benchmark(spark, *enumerate(questions)), settings
        ).collect()
    )
    assert [row.matched_tokens for row in results] == [16, 5, 3] * 2 + [0] * 3
    assert [row.item_ids for row in results] == [[0], [1], [2]] * 2 + [[]] * 3
    assert not any(row.reparameterised for row in results)


def test_edge_case_rows(spark):
    long_text = f"{random_text(100_000, seed=4)} {PASSAGE}"
    rows = [
        (1, None),
        (2, ""),
        (None, QUESTION),
        (3, PASSAGE),
        (3, PASSAGE),
        (3, "clean"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (4, long_text)]), "contaminated"
    )
    benchmark_df = make_benchmark(
        spark, (None, QUESTION), (5, PASSAGE), (6, PASSAGE), (7, None), (8, "")
    )
    results = collect_and_check_passthrough(flag_contaminated(docs, benchmark_df))
    assert sorted(
        (str(row.doc_id), row.contaminated, row.item_ids) for row in results
    ) == [
        ("1", False, []),
        ("2", False, []),
        ("3", False, []),
        ("3", True, [5]),
        ("3", True, [5]),
        ("4", True, [5]),
        ("None", True, []),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_ordered_by_id(clean_df, "text") == [None, "", "clean"]


def test_empty_tables(spark):
    assert flag_contaminated(
        make_numbered_documents(spark, []), make_benchmark(spark, (1, PASSAGE))
    ).isEmpty()
    assert collect_ordered_by_id(
        flag_contaminated(
            make_numbered_documents(spark, [PASSAGE]), make_benchmark(spark)
        ),
        "item_ids",
    ) == [[]]
