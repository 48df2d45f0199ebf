"""Tests for string column expressions using synthetic names."""

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playlens.functions.text import WHITE_SPACE, strip
from playlens.operators.frames import create_local_frame


def collect_stripped_names(spark, names):
    df = create_local_frame(spark, [(name,) for name in names], {"name": "string"})
    return dict(df.select("name", strip("name")).collect())


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    boundary_chars = ["", *WHITE_SPACE, *"!~\x00\x1f\x7fà\u200b\U0001f3b5"]
    names = [*map("".join, product(boundary_chars, ["", "a b"], boundary_chars))]
    expected = {name: name.strip(WHITE_SPACE) for name in names}
    assert collect_stripped_names(spark, [None, *names]) == {None: None, **expected}


def test_strip_skips_btrim_for_unpadded_names(spark, monkeypatch):
    monkeypatch.setattr(F, "btrim", lambda *_: lit("searched"))
    expected = {"a": "a", "(Sø 2)": "(Sø 2)", " a": "searched", "a ": "searched"}
    assert collect_stripped_names(spark, expected) == expected
