"""Deployment jobs: verify that the saved models load and report on their health."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playlens.config import DEFAULTS, Settings
from playlens.functions.times import utc_now
from playlens.jobs.score import BEST
from playlens.ml.store import ModelStore
from playlens.monitoring.alerts import deployment_health
from playlens.sources.workspace import Workspace

FOLDER = "reports/deployment"
STATUS = f"{FOLDER}/status"


def initialize(workspace: Workspace, settings: Settings = DEFAULTS) -> dict:
    """Load all saved models, resolve the default model, then publish and return the status."""
    store = ModelStore(workspace.spark, workspace.models_path)
    loaded_names = [model.name for model in store.load_all()]
    default_name = settings.default_model
    if default_name == BEST:
        default_name = store.best_name(workspace.stored_metrics())
    if default_name not in loaded_names:
        raise FileNotFoundError(
            f"The default model {default_name!r} is not saved at {store.path}"
        )
    status = {
        "initialized_at": utc_now().isoformat(),
        "models_saved": store.names(),
        "models_loaded": loaded_names,
        "default_model": default_name,
        "monitoring_active": settings.monitoring.enabled,
        "settings": asdict(settings),
    }
    workspace.publish_document(STATUS, status)
    return status


def check_health(
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    metrics: DataFrame | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Publish and return the deployment health report; inputs default to the workspace tables."""
    health = deployment_health(
        workspace.stored_metrics() if metrics is None else metrics,
        workspace.history.read() if log is None else log,
        settings.monitoring,
    )
    if settings.default_model != BEST:
        health = health.withColumn("default_model", lit(settings.default_model))
    return workspace.publish_reports(FOLDER, {"health": lambda: health})["health"]
