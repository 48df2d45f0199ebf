"""Exploration job: profile the raw plays and publish the reports."""

from pyspark.sql import DataFrame

from playlens.analytics import profile
from playlens.config import DEFAULTS, EngagementSettings
from playlens.schemas import PLAY_FIELDS, require_columns
from playlens.session import run_concurrently
from playlens.sources.scratch import materialize
from playlens.sources.workspace import Workspace

FOLDER = "reports/exploration"


def explore(
    workspace: Workspace,
    plays: DataFrame,
    settings: EngagementSettings = DEFAULTS.engagement,
) -> DataFrame:
    """Write all profiling reports and the summary as JSON, and return the stored summary.

    The reports take six scans in total: one grouped aggregation and five that read only one or two
    columns each. `plays` should therefore be stored in a columnar format.
    """
    require_columns(plays, PLAY_FIELDS, "plays")

    def compute_artist_and_catalogue_totals() -> tuple[DataFrame, DataFrame]:
        totals = materialize(profile.aggregate_by_artist(plays))
        return totals, materialize(profile.compute_catalogue_size(plays, totals))

    play_aggregates, duration_counts, top_reasons, (artist_totals, catalogue_size) = (
        run_concurrently(
            workspace.spark,
            lambda: materialize(
                profile.aggregate_plays(plays, "year", "hour", "platform", "shuffle")
            ),
            lambda: materialize(profile.count_by_duration(plays)),
            lambda: profile.get_top_reasons(plays),
            compute_artist_and_catalogue_totals,
        )
    )
    reports = {
        "durations": lambda: profile.summarize_durations(
            duration_counts, play_aggregates
        ),
        "reasons": lambda: top_reasons,
        "summary": lambda: profile.build_summary(
            play_aggregates, catalogue_size, settings.song_ms
        ),
        "overview": lambda: profile.build_overview(play_aggregates, catalogue_size),
        "missing_values": lambda: profile.profile_columns(
            play_aggregates, dict(plays.dtypes)
        ),
    }
    charts = {
        "duration_histogram": lambda: profile.build_duration_histogram(duration_counts),
        "artists": lambda: profile.get_top_artists(artist_totals),
        "platforms": lambda: profile.platform_usage(play_aggregates),
        "years": lambda: profile.summarize_yearly_listening(play_aggregates),
        "hours": lambda: profile.summarize_listening_by(play_aggregates, "hour"),
        "shuffle": lambda: profile.summarize_listening_by(play_aggregates, "shuffle"),
    }
    return workspace.publish_reports(FOLDER, reports | charts)["summary"]
