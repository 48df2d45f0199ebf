"""Tests for raw CSV export handling, using Python's csv module as the reference parser."""

import csv
import io
import math
import os
import random
import statistics
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from playlens.config import Settings
from playlens.jobs.ingest import QUARANTINE, ingest_exports
from playlens.jobs.process import load_history
from playlens.jobs.score import QUARANTINED_FILES, prepare_exports
from playlens.layers.gold import build_gold
from playlens.plans import layers, scoring
from playlens.plans.catalog import load_reference_sql
from playlens.schemas import FEATURES, PLAY_FIELDS, InvalidInputError
from playlens.sources.exports import read_exports
from playlens.sources.plays import read_plays
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.made_up import csv_text, exports, make_play


def number(text):
    if not text or set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def time(text):
    try:
        parsed = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if parsed.isoformat(" ") == text else None


def flag(text):
    return {"true": True, "false": False}.get((text or "").lower())


def typed(record):
    parsers = {"ts": time, "ms_played": number, "shuffle": flag, "skipped": flag}
    return {
        name: (
            parsers[name](record.get(name))
            if name in parsers
            else record.get(name) or None
        )
        for name in PLAY_FIELDS
    }


def parse_play_files(data_dir):
    csv.field_size_limit(2**24)
    for file in run_sql(data_dir, "SELECT * FROM play_files"):
        buffer = io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
        header, *lines = [line for line in csv.reader(buffer) if line] or [[]]
        yield file["file_id"], header, [dict(zip(header, line)) for line in lines]


def has_unparseable_value(records, column, parser):
    return any(
        record.get(column) and parser(record[column]) is None for record in records
    )


def expected_errors(header, records):
    has_non_numeric_duration = has_unparseable_value(records, "ms_played", number)
    return (
        not {"track_uri", "ms_played"} <= set(header),
        0 < len(set(FEATURES) & set(header)) < len(FEATURES),
        has_non_numeric_duration,
        not has_non_numeric_duration
        and any((number(record.get("ms_played")) or 0) < 0 for record in records),
        has_unparseable_value(records, "ts", time),
        not records,
    )


def expected_features(plays, max_plays, header):
    def stddev_or_zero(values):
        return float(statistics.stdev(values)) if len(values) > 1 else 0.0

    def fraction_matching(predicate):
        return sum(map(predicate, plays)) / len(plays)

    durations = [row["ms_played"] for row in plays if row["ms_played"] is not None]
    timestamps = [row["ts"] for row in plays if row["ts"]]
    platforms = {row["platform"] for row in plays} - {None}
    mean_duration = statistics.fmean(durations or [0])
    return (
        min(mean_duration / 210_000, 1.0),
        (
            fraction_matching(lambda row: not row["skipped"])
            if "skipped" in header
            else 0.8
        ),
        (
            fraction_matching(lambda row: row["shuffle"] is False)
            if "shuffle" in header
            else 0.3
        ),
        1 / (1 + stddev_or_zero(durations) / mean_duration) if mean_duration else 0.0,
        min(len(platforms) / 6, 1.0) if "platform" in header else 0.3,
        len(plays),
        math.log1p(len(plays)) / math.log1p(max_plays),
        (
            sum(ts.weekday() > 4 for ts in timestamps) / len(plays)
            if "ts" in header
            else 0.3
        ),
        stddev_or_zero([ts.hour for ts in timestamps]) if "ts" in header else 0.5,
        mean_duration,
        stddev_or_zero(durations),
    )


@pytest.fixture(scope="module")
def odd_exports(tmp_path_factory):
    # Synthetic exports, most of them intentionally malformed.
    plays = made_up.make_edge_case_plays(random.Random(3), 60, tracks=10)
    valid_plays = [row for row in plays if (row["ms_played"] or 0) >= 0]
    columns = list(PLAY_FIELDS)
    valid_durations = [" 12 ", "+5", "1.5e3", ".5", "5.", "-0", "1E-2"]
    invalid_durations = [
        "NaN",
        "inf",
        "1e999",
        "1,5",
        "0x1F",
        "5d",
        "\t5",
        "5\n",
        " ",
        "\u0665",
        "-3",
    ]
    invalid_timestamps = [
        "2019-02-30 10:00:00",
        "2019-4-7 18:05:31",
        "2019-04-07",
        "2019-04-07 24:00:00",
        " ",
    ]
    csv_texts = [
        csv_text(plays),
        "\ufeff"
        + csv_text(valid_plays, ["extra", *reversed(columns)], quoting=csv.QUOTE_ALL),
        "\n\r\n" + csv_text([make_play(1)], lineterminator="\n\n"),
        csv_text([make_play(1)]) + "cut,2020-01-01 00:00:00,web,77",
        csv_text([make_play(1, track_name='long, "quoted"\n' * 20_000)]),
        csv_text(
            [
                make_play(1, ms_played=text, skipped="maybe", shuffle="TRUE")
                for text in valid_durations
            ]
        ),
        csv_text(
            [
                make_play(1, ms_played=text, skipped=" true")
                for text in invalid_durations
            ]
        ),
        *[
            csv_text([make_play(1), make_play(2, ts=text)])
            for text in invalid_timestamps
        ],
        *[
            csv_text(valid_plays, [name for name in columns if name != omitted])
            for omitted in columns
        ],
        csv_text([make_play(1, skipped=None, shuffle=None, platform=None, ts=None)]),
        csv_text(valid_plays, [*columns, "total_plays"]),
        csv_text(valid_plays, [*columns, *FEATURES]),
        csv_text([]),
        "\ufeff",
        "",
    ]
    return made_up.write_folder(
        tmp_path_factory.mktemp("exports"), {"play_files": exports(csv_texts)}
    )


@pytest.fixture(params=["sample_dir", "odd_exports", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bronze_contains_records_from_accepted_files(spark, data_dir):
    expected, rejected_ids = [], set()
    for file_id, header, records in parse_play_files(data_dir):
        if set(PLAY_FIELDS) <= set(header) and not has_unparseable_value(
            records, "ts", time
        ):
            expected += [
                (file_id, record_no, *typed(row).values())
                for record_no, row in enumerate(records, 1)
            ]
        else:
            rejected_ids.add(file_id)
    assert_same_rows(layers.ingest_play_files(spark, data_dir).collect(), expected)
    rejected_rows = layers.rejected_play_files(spark, data_dir).collect()
    assert {row.file_id for row in rejected_rows} == rejected_ids


def test_validation_flags(spark, data_dir):
    expected = [
        (
            file_id,
            len(records),
            *expected_errors(header, records),
            not any(expected_errors(header, records)),
        )
        for file_id, header, records in parse_play_files(data_dir)
    ]
    assert_same_rows(
        scoring.validate_scoring_files(spark, data_dir).collect(), expected
    )


def test_scoring_features_are_computed_per_valid_file(spark, data_dir):
    expected = []
    for file_id, header, records in parse_play_files(data_dir):
        plays_by_track = defaultdict(list)
        for row in map(typed, records):
            plays_by_track[row["track_uri"]].append(row)
        plays_by_track.pop(None, None)
        if not any(expected_errors(header, records)):
            max_plays = max(map(len, plays_by_track.values()), default=0)
            expected += [
                (
                    file_id,
                    uri,
                    *expected_features(plays_by_track[uri], max_plays, header),
                )
                for uri in plays_by_track
            ]
    assert_same_rows(
        scoring.scoring_features_per_file(spark, data_dir).collect(), expected
    )


def test_gold_built_from_exports_matches_reference_sql(spark, data_dir, tmp_path):
    bronze_df = layers.ingest_play_files(spark, data_dir)
    plays_df = bronze_df.selectExpr(
        "file_id * 1000000 + record_no AS row_no", *PLAY_FIELDS
    )
    plays_df.write.parquet(str(tmp_path / "plays.parquet"))
    gold_df = layers.process_play_files(spark, data_dir)
    assert_matches_sql(gold_df, tmp_path, load_reference_sql("gold_tracks"))


def test_ingestion_is_idempotent(spark, workspace):
    valid_csv = csv_text([make_play(1), make_play(2)])
    files = exports(
        [
            valid_csv,
            csv_text([make_play(1)], list(PLAY_FIELDS)[:-2]),
            valid_csv,
            valid_csv + "x,soon",
        ]
    )
    for batch in (files[:2], files, files):
        bronze_df = ingest_exports(workspace, made_up.frame(spark, "play_files", batch))
    stored_keys = bronze_df.select("file_id", "record_no").collect()
    assert sorted(stored_keys) == [(1, 1), (1, 2), (3, 1), (3, 2)]
    assert sorted(
        workspace.log(QUARANTINE).read().select("file_id", "reason").collect()
    ) == [
        (2, "missing columns: shuffle, skipped"),
        (4, "unreadable ts"),
    ]


def test_invalid_scoring_files_are_quarantined(spark, workspace):
    files = exports(
        [csv_text([make_play(1)]), csv_text([make_play(1, ms_played=-1)]), ""]
    )
    prepare_exports(workspace, made_up.frame(spark, "play_files", files))
    quarantined = (
        workspace.log(QUARANTINED_FILES).read().select("file_id", "errors").collect()
    )
    assert sorted(quarantined) == [
        (2, ["negative_duration"]),
        (3, ["missing_required", "is_empty"]),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingestion_and_direct_read_match_reference_parser(
    spark, workspace, tmp_path, line_end
):
    text = csv_text(
        made_up.make_edge_case_plays(random.Random(4), 50, tracks=10),
        quoting=csv.QUOTE_ALL,
    )
    text = text.replace('"\r\n', '"' + line_end)
    csv_path = tmp_path / "exports" / "plays.csv"
    csv_path.parent.mkdir()
    csv_path.write_text("\ufeff" + text, encoding="utf-8", newline="")

    def parse_records(content):
        return [
            [*typed(row).values()]
            for row in csv.DictReader(io.StringIO(content, newline=""))
        ]

    bronze_df = ingest_exports(workspace, read_exports(spark, str(csv_path.parent)))
    assert_same_rows(bronze_df.select(*PLAY_FIELDS).collect(), parse_records(text))
    plays_df = read_plays(spark, str(csv_path))
    assert_same_rows(plays_df.collect(), parse_records(text.replace(line_end, "\n")))


def test_modified_file_is_ingested_as_newer_export(spark, workspace, tmp_path):
    csv_path = tmp_path / "exports" / "export.csv"
    csv_path.parent.mkdir()
    for mtime, title in [(1, "Tune"), (2, "Song"), (2, "Song"), (3, "Aria")]:
        csv_path.write_text(csv_text([make_play(1, track_name=title)]), newline="")
        os.utime(csv_path, (mtime, mtime))
        bronze_df = ingest_exports(workspace, read_exports(spark, str(csv_path.parent)))
    assert build_gold(bronze_df).select(
        "total_plays", "track_name_first"
    ).collect() == [(3, "Tune")]


def test_oversized_export_error_includes_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("playlens.sources.exports.MAX_EXPORT_BYTES", 10)
    (tmp_path / "huge.csv").write_text(csv_text([make_play(1)]))
    with pytest.raises(InvalidInputError, match="huge.csv is too large"):
        read_exports(spark, str(tmp_path))


def test_csv_history_preserves_wall_clock_time_across_iso_formats(
    spark, workspace, tmp_path
):
    # This hour falls in a daylight saving gap in the session time zone.
    suffixes = ("", "Z", ".250000", ".25Z")
    iso_strings = [
        f"2024-03-10{sep}02:30:00{suffix}" for sep in " T" for suffix in suffixes
    ]
    csv_path = tmp_path / "plays.csv"
    csv_path.write_text(
        csv_text([make_play(1, ts=text) for text in iso_strings]), newline=""
    )
    timestamps = [row.ts for row in load_history(workspace, str(csv_path)).collect()]
    assert timestamps == [
        datetime.fromisoformat(text).replace(tzinfo=None) for text in iso_strings
    ]


def test_csv_history_with_missing_columns_is_rejected(workspace, tmp_path):
    csv_path = tmp_path / "plays.csv"
    csv_path.write_text(csv_text([make_play(1)], list(PLAY_FIELDS)[:-2]), newline="")
    with pytest.raises(InvalidInputError, match="shuffle, skipped"):
        load_history(workspace, str(csv_path))


def test_large_csv_without_multiline_records_is_read_in_parallel(spark, tmp_path):
    csv_path = tmp_path / "plays.csv"
    csv_path.write_text(csv_text([make_play(1)] * 100_000), newline="")
    plays_df = read_plays(spark, str(csv_path), Settings(csv_line_breaks=False))
    assert (plays_df.count(), plays_df.rdd.getNumPartitions() > 1) == (100_000, True)


def test_csv_history_raises_on_unparseable_timestamp(spark, tmp_path):
    csv_path = tmp_path / "plays.csv"
    csv_path.write_text("song,ts,ms_played\na,yesterday,long\n")
    plays_df = read_plays(
        spark, str(csv_path), Settings(column_names={"song": "track_uri"})
    )
    assert plays_df.select("track_uri", "ms_played").collect() == [("a", None)]
    with pytest.raises(PySparkException, match="Unreadable ts: yesterday"):
        plays_df.collect()


def test_csv_history_with_mismatched_headers_is_rejected(spark, tmp_path):
    csv_dir = tmp_path / "plays.csv"
    csv_dir.mkdir()
    for name, header in (("a", list(PLAY_FIELDS)), ("b", sorted(PLAY_FIELDS))):
        (csv_dir / f"{name}.csv").write_text(
            csv_text([make_play(1)], header), newline=""
        )
    with pytest.raises(Exception, match="header does not conform"):
        read_plays(spark, str(csv_dir)).collect()
