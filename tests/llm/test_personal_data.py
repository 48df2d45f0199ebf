"""Tests for PII detection. Every address and number is synthetic or a published test value."""

import random
import re

from playlens.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    collect_ordered_by_id,
    collect_and_check_passthrough,
    documents,
    make_numbered_documents,
    with_clashing_columns,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_spans(spark, *texts):
    spans_per_doc = collect_ordered_by_id(
        find_personal_data(make_numbered_documents(spark, texts)), "personal_data"
    )
    return [
        [(span.kind, text[span.start : span.end], span.score) for span in spans]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_base_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        *(
            "a@b.co",
            "4111 1111-1111 1111",
            "378282246310005",
            "10.0.0.255",
            "1.2.3.256",
            "0001",
        ),
        *(
            "+1 (212) 555-0147",
            "+49",
            "99999999999",
            "é",
            "😀",
            " order ",
            *"ab@..--_+  (12)0\n",
        ),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    spans_per_doc = collect_ordered_by_id(
        find_personal_data(make_numbered_documents(spark, texts)), "personal_data"
    )
    for text, spans in zip(texts, spans_per_doc, strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == find_reference_spans(text)


def test_validates_checksums(spark):
    assert detect_pii_spans(
        spark,
        "GB82 WEST 1234 5698 7654 32",
        "GB83 WEST 1234 5698 7654 32",
        "routing 111000025",
        "routing 111000026",
        "7 4111111111111111",
        "7 4111111111111112",
    ) == [
        *([("iban", "GB82 WEST 1234 5698 7654 32", 0.85)], []),
        *([("routing_number", "111000025", 0.6)], []),
        *([("issued_card", "4111111111111111", 0.6)], []),
    ]


def test_context_words_adjust_score(spark):
    assert detect_pii_spans(
        spark,
        "078-05-1120",
        "SSN: 078-05-1120",
        "SSN" + " " * 60 + "078-05-1120",
        "(212) 555-0147",
        "(212) 555-0147 is the serial",
        "version 1.2.3.4",
        "call +1 (212) 555-0147",
    ) == [
        *([], [("ssn", "078-05-1120", 0.7)], []),
        *([("national_phone", "(212) 555-0147", 0.55)], []),
        [("ip", "1.2.3.4", 0.55)],
        [("phone", "+1 (212) 555-0147", 1.0)],
    ]


def test_masking_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 a@b.co\ufeff é"),
        (3, "x@10.0.0.1!"),
        (3, "x@10.0.0.1!"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "personal_data")
    actual = collect_and_check_passthrough(find_personal_data(docs))
    expected = ["", "", "😀 <email>\ufeff é", "<email>!", "<email>!"]
    assert [row.masked_text for row in actual] == expected
    assert find_personal_data(make_numbered_documents(spark, [])).isEmpty()


def test_masking_handles_long_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4," * 20_000,
    ]
    masked = collect_ordered_by_id(
        find_personal_data(make_numbered_documents(spark, texts)), "masked_text"
    )
    assert masked == [*texts[:2], "<email>", "é <ip>," * 20_000]
