"""Queries that build the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from playlens.analytics import what_if
from playlens.jobs.ingest import ingest_exports
from playlens.jobs.process import GoldTable, process_plays, write_silver
from playlens.layers.bronze import get_rejected_files
from playlens.layers.gold import compute_label_distribution
from playlens.layers.silver import build_cleaning_audit
from playlens.layers.track_stats import compute_play_statistics
from playlens.plans.inputs import build_gold_from_dir, table, create_workspace_with_gold
from playlens.schemas import GOLD
from playlens.sources.workspace import Workspace


def ingest_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV exports into the bronze table as typed records."""
    bronze_df = ingest_exports(
        Workspace.scratch(spark), table(spark, data_dir, "play_files")
    )
    return bronze_df.drop("arrival_no")


def rejected_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV exports rejected at ingestion, with their rejection reasons."""
    return get_rejected_files(table(spark, data_dir, "play_files"))


def process_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV exports and write the silver and gold tables."""
    workspace = Workspace.scratch(spark)
    bronze_df = ingest_exports(workspace, table(spark, data_dir, "play_files"))
    return process_plays(workspace, bronze_df).select(*GOLD)


def silver_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid plays to the silver table with calendar, context and engagement columns."""
    return write_silver(Workspace.scratch(spark), table(spark, data_dir, "plays"))


def silver_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit of all raw plays dropped during cleaning."""
    return build_cleaning_audit(table(spark, data_dir, "plays"))


def track_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time range, duration statistics, behaviour rates and diversity per track."""
    return compute_play_statistics(table(spark, data_dir, "plays"))


def gold_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one gold row per track with its features, engagement score, label and split."""
    return (
        create_workspace_with_gold(spark, data_dir, names=True)
        .gold.read()
        .select(*GOLD)
    )


def gold_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per label and split, with totals."""
    return compute_label_distribution(build_gold_from_dir(spark, data_dir))


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from historical plays, then incrementally merge the new plays."""
    gold_table = GoldTable(Workspace.scratch(spark))
    gold_table.rebuild(table(spark, data_dir, "plays"))
    gold_table.merge(table(spark, data_dir, "new_plays"), delivery="new_plays")
    return gold_table.table.read().select(*GOLD, "added_plays", "change_kind")


def engagement_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks whose label changes when the new plays are added to the history."""
    history_df = table(spark, data_dir, "plays")
    new_plays_df = table(spark, data_dir, "new_plays")
    return what_if.simulate_label_changes(history_df, new_plays_df)


def engagement_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label sensitivity to the assumed song length and the thresholds."""
    return what_if.sweep_settings(table(spark, data_dir, "plays"))
