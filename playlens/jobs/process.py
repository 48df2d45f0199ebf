"""Processing jobs: build the silver and gold tables from raw plays, in full or incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from playlens.config import DEFAULTS, EngagementSettings, Settings
from playlens.layers.gold import compute_label_distribution, score_tracks
from playlens.layers.incremental import merge_totals, aggregate_mergeable_totals
from playlens.layers.silver import clean_plays, cleaning_counts
from playlens.operators.frames import rows_as_array, row_count
from playlens.schemas import (
    PLAY_FIELDS,
    STORED_GOLD,
    InvalidInputError,
    require_columns,
)
from playlens.session import run_concurrently
from playlens.sources.plays import read_plays
from playlens.sources.scratch import materialize
from playlens.sources.workspace import Workspace

LAYER_REPORT = "reports/processing.json"
TRACK_TOTALS = "data/track_totals"
TYPED_PLAYS = "data/raw_plays.parquet"


def load_history(
    workspace: Workspace, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert a CSV play history to typed Parquet once, so later scans can use column pruning.

    No cleaning is applied. A missing column or unparseable timestamp fails the job with an error
    that identifies it.
    """
    plays = read_plays(workspace.spark, path, settings)
    require_columns(plays, PLAY_FIELDS, path)
    typed_table = workspace.snapshot(TYPED_PLAYS)
    typed_table.replace(plays)
    return typed_table.read()


def read_gold(workspace: Workspace, path: str | None = None) -> DataFrame:
    """Read the gold table from the workspace, or from `path` (Parquet or CSV, by extension)."""
    if path is None:
        return workspace.gold.read()
    return workspace.read_input(path, STORED_GOLD)


def write_silver(
    workspace: Workspace,
    plays: DataFrame,
    settings: EngagementSettings = DEFAULTS.engagement,
) -> DataFrame:
    """Overwrite the silver table with the cleaned plays and return it."""
    workspace.silver.replace(clean_plays(plays, settings))
    return workspace.silver.read()


def build_layer_report(plays: DataFrame, gold: DataFrame) -> DataFrame:
    """Return one row with dropped-row counts, layer sizes, and track counts per split and label."""
    # An `Observation` would avoid this scan, but in Spark 4.1 it makes the session unserializable,
    # which breaks prediction with MLlib's binary classifiers.
    return plays.agg(*cleaning_counts()).withColumns(
        {
            "gold_rows": row_count(gold),
            "gold_columns": lit(len(gold.columns)),
            "tracks": rows_as_array(compute_label_distribution(gold)),
        }
    )


class GoldTable:
    """A workspace's gold table, maintained by full rebuilds or incremental batch merges.

    Mergeable track totals are stored alongside gold, so a merge reads no historical plays and
    rewrites only the buckets containing the batch's tracks. The totals table records the batches
    applied since the last full rebuild. Both tables commit a new version only once it is fully
    written, so an interrupted merge is safe to retry.
    """

    def __init__(
        self,
        workspace: Workspace,
        settings: EngagementSettings = DEFAULTS.engagement,
        *,
        names: bool = True,
    ) -> None:
        self.totals = workspace.bucketed(TRACK_TOTALS)
        self.table = workspace.gold
        self._settings, self._names = settings, names

    def rebuild(self, plays: DataFrame) -> None:
        """Rebuild the track totals and the gold table from the full history of raw plays."""
        self.totals.replace(
            aggregate_mergeable_totals(plays, self._settings, names=self._names)
        )
        self.table.replace(self.scores())

    def add(self, plays: DataFrame, delivery: str) -> None:
        """Merge raw plays into the totals only, unless batch `delivery` was already applied."""
        if self.totals.holds(delivery):
            return
        if self.table.exists() and not self.totals.exists():
            raise InvalidInputError(
                f"{self.table.root.path} has no track totals; rebuild it first"
            )

        def with_batch_id(totals: DataFrame) -> DataFrame:
            return totals.withColumn("delivery", lit(delivery))

        batch_totals = materialize(
            with_batch_id(
                aggregate_mergeable_totals(plays, self._settings, names=self._names)
            )
        )
        self.totals.merge(
            batch_totals,
            lambda existing, updates: with_batch_id(merge_totals(existing, updates)),
            delivery,
        )

    def merge(self, plays: DataFrame, delivery: str) -> None:
        """Merge a batch of raw plays idempotently and publish the result."""
        self.add(plays, delivery)
        self.publish()

    def publish(self) -> None:
        """Write the scores to the gold table for downstream jobs, unless it is up to date."""
        source_tag = f"totals-{self.totals.current_name()}"
        if not self.table.holds(source_tag):
            self.table.replace(self.scores(), source_tag)

    def scores(self) -> DataFrame:
        """Return gold as of the latest batch, applying the catalogue-wide min and max on read."""
        scored = score_tracks(self.totals.read(), self._settings)
        columns = [name for name in STORED_GOLD if name in scored.columns]
        batch_ids = self.totals.tags()
        if not batch_ids:
            return scored.select(columns)
        is_latest_batch = col("delivery") == batch_ids[-1]
        return scored.select(
            *columns,
            when(is_latest_batch, col("added_plays")).otherwise(0).alias("added_plays"),
            when(is_latest_batch, col("change_kind"))
            .otherwise("kept")
            .alias("change_kind"),
        )


def process_plays(
    workspace: Workspace,
    plays: DataFrame,
    settings: EngagementSettings = DEFAULTS.engagement,
) -> DataFrame:
    """Overwrite silver, gold, the gold CSV export and the layer report; return the gold table."""
    # Cleaning is idempotent, so gold can be built from silver and raw plays are read only twice.
    GoldTable(workspace, settings).rebuild(write_silver(workspace, plays, settings))
    gold = workspace.gold.read()
    run_concurrently(
        workspace.spark,
        lambda: workspace.gold_csv.replace(gold),
        lambda: workspace.snapshot(LAYER_REPORT).replace(
            build_layer_report(plays, gold)
        ),
    )
    return gold
