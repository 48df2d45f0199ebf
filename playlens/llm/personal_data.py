"""Personal data (PII) detection and masking, using only built-in expressions and no shuffle.

Regular expressions find candidate spans, validators such as the Luhn or mod-97 checksum verify
them, and context words adjust the score. Offsets are in code points, and end offsets are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    format_string,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from playlens.llm.expressions import let, exclusive_prefix_maxima, exclusive_prefix_sums
from playlens.llm.rows import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 48
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Context words that suggest a number or address is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)

_SPANS_TYPE = "array<struct<start:int,precedence:int,end:int,kind:string,score:double>>"


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(split(digits, ""), lambda digit, i: term_fn(digit.cast("int"), i))
    return aggregate(terms, lit(0), lambda total, value: total + value)


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, digit * 2).otherwise(digit * 2 - 9)
        )

    def validate(digits: Column) -> Column:
        passes_luhn = _digit_sum(reverse(digits), luhn_term) % 10 == 0
        return when(length(digits).between(12, 19), passes_luhn).otherwise(False)

    return let(_digits(match), validate)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a valid ISO 13616 mod-97 checksum."""

    def update_remainder(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (acc * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def is_routing_number(match: Column) -> Column:
    """Check that a nine-digit match passes the 3-7-1 checksum for US bank routing numbers."""
    weights = array(lit(3), lit(7), lit(1))
    return _digit_sum(match, lambda digit, i: digit * weights[i % 3]) % 10 == 0


def is_social_security_number(match: Column) -> Column:
    """Check that the SSN area, group and serial numbers are in valid ranges."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def is_phone_number(match: Column) -> Column:
    return length(_digits(match)).between(9, 15)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Candidates are the leftmost non-overlapping matches of `pattern`, which runs only on texts that
    match the cheap prefilter regex `sign`. Matches from a `fallback` recognizer are suppressed when
    contained in a span of another kind.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    sign: str = "[0-9]"
    fallback: bool = False


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "mastercard",
    "visa",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# The possessive quantifiers and lookbehinds do not change what these four patterns match. They
# prevent quadratic runtime and stack overflows on long runs of letters or digits.
# The base scores are high enough that the context penalty cannot push a span below `MIN_SCORE`.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        ("contact", "email", "mail", "write", "correo", "courriel"),
        sign="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        0.75,
        ("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", is_card_number, 0.8, _CARD_WORDS),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, 0.75, _PHONE_WORDS
    ),
)

# Recognizers with a base score below `MIN_SCORE` need a supporting context word to report a span.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        is_iban,
        0.85,
        ("account", "bank", "iban", "transfer", "compte", "cuenta", "konto"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        0.4,
        ("social security", "ssn", "taxpayer"),
        fallback=True,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        is_routing_number,
        0.3,
        ("aba", "routing", "transit"),
        fallback=True,
    ),
    Recognizer(
        "issued_card",
        r"\b(?:[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})\b",
        is_card_number,
        0.6,
        _CARD_WORDS,
        fallback=True,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        is_phone_number,
        0.55,
        _PHONE_WORDS,
        fallback=True,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _context_score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def context_contains(words: Sequence[str]) -> Column:
        window_size = lit(CONTEXT_CHARACTERS)
        context = concat_ws(" ", right(before, window_size), left(after, window_size))
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")

    adjustment = (
        context_contains(recognizer.supporting_words) * CONTEXT_BOOST
        - context_contains(NEGATIVE_CONTEXT_WORDS) * CONTEXT_PENALTY
    )
    return F.round(least(adjustment + recognizer.score, lit(1.0)), 6)


def _find_validated_spans(
    text: Column, recognizer: Recognizer, precedence: int
) -> Column:
    """Return validated spans, computing offsets from prefix sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, gap_offsets: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            start = gap_offsets[i] + length(gaps[i])
            span = struct(
                start.alias("start"),
                lit(precedence).alias("precedence"),
                (start + length(match)).alias("end"),
                lit(recognizer.kind).alias("kind"),
                _context_score(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(recognizer.confirms(match), span)

        return F.filter(transform(matches, build_span), lambda span: span.isNotNull())

    def locate_matches(matches: Column) -> Column:
        def locate_from_gaps(gaps: Column) -> Column:
            lengths = transform(
                matches, lambda match, i: length(gaps[i]) + length(match)
            )
            return let(
                exclusive_prefix_sums(lengths),
                lambda gap_offsets: build_spans(matches, gaps, gap_offsets),
            )

        spans = let(split(text, recognizer.pattern), locate_from_gaps)
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans (kind, start, end, score), sorted by start offset, then recognizer order."""
    fallback_flags = array(*(lit(recognizer.fallback) for recognizer in recognizers))

    def run_recognizers(bound_text: Column, prefilter: str) -> Column:
        span_arrays = [
            _find_validated_spans(bound_text, recognizer, precedence)
            for precedence, recognizer in enumerate(recognizers)
            if recognizer.sign == prefilter
        ]
        return when(bound_text.rlike(prefilter), concat(*span_arrays)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    def detect_spans(bound_text: Column) -> Column:
        prefilters = dict.fromkeys(recognizer.sign for recognizer in recognizers)
        candidates = concat(
            *(run_recognizers(bound_text, prefilter) for prefilter in prefilters)
        )
        return sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))

    def drop_contained_fallbacks(spans: Column) -> Column:
        return let(
            exclusive_prefix_maxima(spans["end"]),
            lambda prev_max_ends: F.filter(
                spans,
                lambda span, i: ~fallback_flags[span["precedence"]]
                | (span["end"] > prev_max_ends[i]),
            ),
        )

    fields = ("kind", "start", "end", "score")
    spans = let(let(text, detect_spans), drop_contained_fallbacks)
    return transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `<kind>`; overlapping spans share the first span's placeholder."""

    def build_masked_text(
        utf32_bytes: Column, bound_spans: Column, prev_max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to keep the slice intact.
            segment = substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(b"\0\0\xfe\xff"), segment), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            placeholder = format_string("<%s>", span["kind"])
            preceding_text = slice_text(prev_max_ends[i], span["start"])
            return when(
                span["start"] >= prev_max_ends[i], concat(preceding_text, placeholder)
            )

        last_end = coalesce(array_max(bound_spans["end"]), lit(0))
        return concat_ws(
            "", transform(bound_spans, mask_span), slice_text(last_end, length(text))
        )

    # UTF-32 allows constant-time access by offset, whereas UTF-8 must be scanned from the start.
    return let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            spans,
            lambda bound_spans: let(
                exclusive_prefix_maxima(bound_spans["end"]),
                lambda prev_max_ends: build_masked_text(
                    utf32_bytes, bound_spans, prev_max_ends
                ),
            ),
        ),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the detected `personal_data` spans and `masked_text`, which replaces them with `<kind>`.

    Each row is processed independently on its full text, so IDs may be null or duplicated. Null
    text is treated as empty, producing no spans and an empty `masked_text`. Empty input returns an
    empty DataFrame.
    """
    docs_with_spans = docs.withColumn(
        "personal_data", personal_data_spans(text_or_empty(), recognizers, min_score)
    )
    return docs_with_spans.withColumn(
        "masked_text", mask_spans(text_or_empty(), col("personal_data"))
    )
