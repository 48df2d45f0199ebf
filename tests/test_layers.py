"""Tests for the silver and gold layers on hand-computed cases, and for the jobs that write them."""

import random
import re
import sys
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, expr, lit

from playlens.config import EngagementSettings
from playlens.functions.text import WHITE_SPACE
from playlens.jobs import process
from playlens.layers.gold import build_gold, categorize_score
from playlens.layers.incremental import aggregate_mergeable_totals
from playlens.layers.silver import clean_plays
from playlens.layers.track_stats import compute_play_statistics
from playlens.plans import dashboard
from playlens.plans.catalog import get_named_queries, load_reference_sql
from playlens.plans.inputs import table
from playlens.schemas import PLAY_FIELDS, STORED_GOLD, InvalidInputError
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import make_play


def make_plays_df(spark, rows):
    return made_up.frame(spark, "plays", rows)


def build_gold_by_track(plays_df):
    return {row.track_uri: row for row in build_gold(plays_df).collect()}


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {char for char in map(chr, range(sys.maxunicode)) if char.isspace()}
    assert set(WHITE_SPACE) == whitespace - separators


def test_cleaning_error_lists_missing_columns(spark):
    with pytest.raises(InvalidInputError, match="platform, skipped"):
        clean_plays(make_plays_df(spark, []).drop("skipped", "platform"))


def test_cleaning_allows_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    silver_df = clean_plays(table(spark, sample_dir, "plays"))
    silver_df.select("track_uri", "completion_rate").explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    [pushed_filters] = [line for line in plan_lines if line.startswith("PushedFilters")]
    [read_schema] = [line for line in plan_lines if line.startswith("ReadSchema")]
    assert "LessThanOrEqual(ms_played,1800000)" in pushed_filters
    assert "album_name" not in read_schema


def test_scores_match_hand_computed_values(spark):
    rows = [
        make_play(1, "best", ms_played=210_000, album_name=None),
        make_play(2, "best", ms_played=900_000, platform=None, track_name="Later"),
        make_play(3, "middle"),
        make_play(
            4, "worst", ms_played=0, shuffle=None, skipped=None, ts=datetime(2025, 1, 1)
        ),
    ]
    gold = build_gold_by_track(make_plays_df(spark, rows))
    # The raw scores are 1, 0.175 + 0.25 + 0.2 + 0.1 + 0.05, and 0.1 + 0.05.
    assert gold["middle"].final_engagement_score == round(
        (0.775 - 0.15) / (1 - 0.15), 9
    )
    assert {uri: row.engagement_category for uri, row in gold.items()} == {
        "best": "High",
        "middle": "Medium",
        "worst": "Low",
    }
    assert (gold["best"].track_name_first, gold["best"].album_name_first) == (
        "Song",
        "Album",
    )
    assert (gold["worst"].hour_variability, gold["worst"].consistency_score) == (
        None,
        1.0,
    )
    assert gold["worst"].data_split == "unknown"


def test_track_name_comes_from_earliest_play_without_row_numbers(spark):
    rows = [
        make_play(1, track_name="Late"),
        make_play(2, track_name="Soon", ts=datetime(2015, 1, 1)),
    ]
    assert (
        build_gold_by_track(make_plays_df(spark, rows).drop("row_no"))[
            "a"
        ].track_name_first
        == "Soon"
    )


@pytest.mark.parametrize("order", [["row_no"], ["file_id", "record_no"], []])
def test_first_non_null_names_are_aggregated_without_sorting_plays(
    spark, tmp_path, order
):
    rows = [
        make_play(3, track_name="Early in the alphabet", ts=datetime(2022, 1, 1)),
        make_play(1, track_name=" First ", album_name=None, ts=datetime(2020, 1, 1)),
        make_play(2, album_name="Second", ts=datetime(2021, 1, 1)),
    ]
    lineage_columns = {
        "file_id": expr("row_no div 2 - 9"),
        "record_no": expr("row_no % 2"),
    }
    source_df = table(spark, made_up.write_folder(tmp_path, {"plays": rows}), "plays")
    plays_df = source_df.withColumns(lineage_columns).select(*order, *PLAY_FIELDS)
    totals_df = aggregate_mergeable_totals(plays_df, EngagementSettings())

    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    operators = re.findall(r"- (Sort|HashAggregate|FileScan)", plan)
    assert {parent for parent, child in pairwise(operators) if child == "FileScan"} == {
        "HashAggregate"
    }
    assert totals_df.select("track_name_first", "album_name_first").collect() == [
        ("First", "Second")
    ]


def test_identical_tracks_get_null_score_and_low_category(spark, tmp_path):
    data_dir = made_up.write_folder(
        tmp_path, {"plays": [make_play(1, "a"), make_play(2, "b")]}
    )
    kpis = dashboard.portfolio_kpis(spark, data_dir).first()
    assert (kpis.portfolio_score, kpis.low_pct, kpis.high_risk_songs) == (
        None,
        100.0,
        0,
    )
    assert dashboard.score_histogram(spark, data_dir).isEmpty()
    correlations = dashboard.score_correlations(spark, data_dir).collect()
    assert {row.correlation for row in correlations} == {None}


def test_thresholds_are_inclusive(spark):
    scores = (0.449999999, 0.45, 0.749999999, 0.75)
    labels_df = spark.range(1).select(
        *[categorize_score(lit(score), 0.75, 0.45) for score in scores]
    )
    assert labels_df.first() == ("Low", "Medium", "Medium", "High")


@pytest.mark.parametrize("duration_type", ["bigint", "double"])
def test_completion_rate_is_capped_before_computing_median(spark, duration_type):
    plays_df = make_plays_df(
        spark, [make_play(1, ms_played=105_000), make_play(2, ms_played=420_000)]
    )
    cast_df = plays_df.withColumn("ms_played", col("ms_played").cast(duration_type))
    stats = compute_play_statistics(cast_df).first()
    assert (stats.ms_played_median, stats.completion_rate_median) == (262_500, 0.75)


@pytest.mark.parametrize("name", ["gold_incremental_merge", "track_play_stats"])
def test_distinct_counts_are_exact_beyond_bitmask_capacity(spark, tmp_path, name):
    tables = made_up.make_edge_case_tables()
    for row in tables["plays"]:
        row.update(
            platform=f"device {row['row_no'] % 90}",
            reason_start=str(row["row_no"] % 80),
        )
    data_dir = made_up.write_folder(tmp_path, tables)
    assert_matches_sql(
        get_named_queries()[name](spark, data_dir), data_dir, load_reference_sql(name)
    )


def test_reprocessing_overwrites_all_outputs(spark, workspace):
    process.process_plays(workspace, make_plays_df(spark, [make_play(1, "gone")]))
    rows = [
        make_play(1, "a"),
        make_play(2, "b", ms_played=0),
        make_play(3, None),
        make_play(4, ms_played=-1),
    ]
    settings = EngagementSettings(song_ms=105_000, train_years=(), test_years=(2020,))
    gold_df = process.process_plays(workspace, make_plays_df(spark, rows), settings)

    actual_df = gold_df.select("track_uri", "completion_rate_score", "data_split")
    assert sorted(actual_df.collect()) == [("a", 1.0, "test"), ("b", 0.0, "test")]
    assert workspace.silver.read().count() == 2
    gold_csv_df = process.read_gold(workspace, workspace.gold_csv.root.path)
    assert_same_rows(gold_csv_df.collect(), gold_df.collect())
    [report] = workspace.snapshot(process.LAYER_REPORT).read().collect()
    assert (report.initial_rows, report.final_rows, report.gold_rows) == (4, 2, 2)
    assert (report.critical_null_rows, report.invalid_duration_rows) == (1, 1)
    assert len(report.tracks) == 6


def test_incremental_merges_match_full_build_after_failure_and_retry(
    spark, workspace, monkeypatch
):
    rows = made_up.make_edge_case_plays(random.Random(5), 300, tracks=60)
    rows.sort(key=lambda row: row["row_no"])
    first_df, second_df, third_df = (
        make_plays_df(spark, batch) for batch in (rows[:99], rows[99:110], rows[110:])
    )
    gold_table = process.GoldTable(workspace)
    gold_table.merge(first_df, "first")
    rows_before = workspace.gold.read().collect()

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(process, "score_tracks", None)
        gold_table.merge(second_df, "second")
    assert_same_rows(workspace.gold.read().collect(), rows_before)

    for plays_df, delivery_id in (
        (second_df, "second"),
        (third_df, "third"),
        (second_df, "second"),
    ):
        process.GoldTable(workspace).merge(plays_df, delivery_id)
    expected_df = build_gold(make_plays_df(spark, rows))
    assert_same_rows(
        workspace.gold.read().select(*STORED_GOLD).collect(), expected_df.collect()
    )


def test_incremental_merge_after_full_build(spark, workspace):
    rows = made_up.make_edge_case_plays(random.Random(6), 100, tracks=20)
    rows.sort(key=lambda row: row["row_no"])
    process.GoldTable(workspace).merge(
        make_plays_df(spark, [make_play(1, "superseded")]), "early"
    )
    process.process_plays(workspace, make_plays_df(spark, rows[:60]))
    process.GoldTable(workspace).merge(make_plays_df(spark, rows[60:]), "late")
    expected_df = build_gold(make_plays_df(spark, rows))
    assert_same_rows(
        workspace.gold.read().select(*STORED_GOLD).collect(), expected_df.collect()
    )


def test_delivery_is_reapplied_exactly_once_after_rebuild(spark, workspace):
    gold_table = process.GoldTable(workspace)
    play_counts = []
    for _ in range(2):
        gold_table.rebuild(make_plays_df(spark, [make_play(1)]))
        for _ in range(2):
            gold_table.merge(
                make_plays_df(spark, [make_play(1), make_play(2)]), "monday"
            )
            play_counts.append(workspace.gold.read().first().total_plays)
    assert play_counts == [3, 3, 3, 3]


def test_single_track_delivery_rewrites_one_bucket(spark, workspace):
    gold_table = process.GoldTable(workspace)
    gold_table.add(
        make_plays_df(spark, [make_play(i, f"t{i}") for i in range(100)]), "first"
    )
    files_before = set(gold_table.totals.read().inputFiles())
    gold_table.add(make_plays_df(spark, [make_play(1, "t7")]), "second")
    files_after = set(gold_table.totals.read().inputFiles())
    assert (len(files_after - files_before), len(files_after & files_before)) == (
        1,
        workspace.track_buckets - 1,
    )
    change_counts_df = gold_table.scores().groupBy("change_kind").count()
    assert dict(change_counts_df.collect()) == {"updated": 1, "kept": 99}
