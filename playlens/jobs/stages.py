"""The end-to-end pipeline: six stages from raw plays to a health-checked deployment.

Stages share state only through the persisted gold table, models and metrics, so each stage can run
independently and an interrupted run can be resumed.
"""

import logging
import time
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame

from playlens.config import Settings
from playlens.jobs import dashboard, deploy
from playlens.jobs.evaluate import evaluate_models
from playlens.jobs.explore import explore
from playlens.jobs.process import load_history, process_plays
from playlens.jobs.train import train_models
from playlens.operators.frames import create_local_frame
from playlens.session import run_concurrently
from playlens.sources.formats import infer_format
from playlens.sources.plays import read_plays
from playlens.sources.tables import validate_tag, new_tag
from playlens.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Sentinel `plays_path` value that selects the workspace's bronze table as input.
BRONZE_INPUT = "bronze"
STAGES = ("eda", "processing", "training", "evaluation", "dashboard", "deployment")
STAGE_RECORD_SCHEMA = {
    "stage_no": "int",
    "stage": "string",
    "status": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "duration_seconds": "double",
}


class StageFailedError(RuntimeError):
    """Raised when a stage fails. The error is also recorded in the run summary."""


class _StageRunner:
    """Runs pipeline stages. Each stage method returns its input and output row counts."""

    def __init__(self, workspace: Workspace, settings: Settings) -> None:
        self.workspace = workspace
        self.settings = settings

    @cached_property
    def plays(self) -> DataFrame:
        path = self.settings.plays_path
        if path == BRONZE_INPUT:
            return self.workspace.bronze.read()
        if infer_format(path) == "parquet":
            return read_plays(self.workspace.spark, path, self.settings)
        return load_history(self.workspace, path, self.settings)

    def eda(self) -> tuple[int, int]:
        summaries = explore(
            self.workspace, self.plays, self.settings.engagement
        ).collect()
        return summaries[0].total_plays, len(summaries)

    def processing(self) -> tuple[int, int]:
        gold = process_plays(self.workspace, self.plays, self.settings.engagement)
        return self.plays.count(), gold.count()

    def training(self) -> tuple[int, int]:
        models = train_models(self.workspace, self.settings.training).collect()
        return models[0].fit_tracks, len(models)

    def evaluation(self) -> tuple[int, int]:
        predictions = evaluate_models(
            self.workspace, split=self.settings.evaluation_split
        )
        model_counts = [
            count for _, count in predictions.groupBy("model_name").count().collect()
        ]
        return max(model_counts, default=0), sum(model_counts)

    def dashboard(self) -> tuple[int, int]:
        export, _ = run_concurrently(
            self.workspace.spark,
            lambda: dashboard.publish_datasets(self.workspace),
            lambda: dashboard.publish_charts(self.workspace),
        )
        return self.workspace.gold.read().count(), export.count()

    def deployment(self) -> tuple[int, int]:
        status = deploy.initialize(self.workspace, self.settings)
        deploy.check_health(self.workspace, self.settings)
        return len(status["models_saved"]), len(status["models_loaded"])


def get_summary_name(run_id: str) -> str:
    """Return the name of the workspace document that stores the run summary."""
    return f"reports/runs/{validate_tag(run_id)}"


def run_stages(
    workspace: Workspace,
    settings: Settings,
    stages: Collection[str] = STAGES,
    run_id: str | None = None,
) -> DataFrame:
    """Run the selected stages in pipeline order and return one record per stage.

    The summary is saved after every stage. Pass the `run_id` of an earlier run to resume it,
    skipping its completed stages. A stage failure is recorded and aborts the run.
    """
    unknown_stages = sorted(set(stages) - set(STAGES))
    if unknown_stages:
        raise ValueError(f"Unknown stages: {', '.join(unknown_stages)}")
    run_id = run_id or new_tag()
    summary = workspace.read_document(get_summary_name(run_id)) or {
        "run_id": run_id,
        "stages": {},
    }
    records = summary["stages"]
    runner = _StageRunner(workspace, settings)

    selected_stages = [stage for stage in STAGES if stage in stages]
    for stage in selected_stages:
        if records.get(stage, {}).get("status") == "completed":
            continue
        log.info("Run %s: starting stage %s", run_id, stage)
        record = records[stage] = {"stage_no": STAGES.index(stage) + 1, "stage": stage}
        start_time = time.monotonic()
        try:
            rows_in, rows_out = getattr(runner, stage)()
            record.update(status="completed", rows_in=rows_in, rows_out=rows_out)
        except Exception as error:
            record.update(status="failed", error=str(error))
            raise StageFailedError(
                f"Stage {stage} of run {run_id} failed: {error}"
            ) from error
        finally:
            record["duration_seconds"] = time.monotonic() - start_time
            workspace.publish_document(get_summary_name(run_id), summary)

    rows = [
        [records[stage][name] for name in STAGE_RECORD_SCHEMA]
        for stage in selected_stages
    ]
    return create_local_frame(workspace.spark, rows, STAGE_RECORD_SCHEMA)
