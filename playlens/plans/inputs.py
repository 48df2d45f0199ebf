"""Helpers that read tables from a data directory and build shared query inputs."""

from pyspark.sql import DataFrame, SparkSession

from playlens.jobs.train import fit_and_save
from playlens.layers.gold import build_gold
from playlens.ml.examples import TrainingData
from playlens.ml.grids import settings_without_search
from playlens.sources.workspace import Workspace


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def build_gold_from_dir(
    spark: SparkSession, data_dir: str, *, names: bool = False
) -> DataFrame:
    return build_gold(table(spark, data_dir, "plays"), names=names)


def create_workspace_with_gold(
    spark: SparkSession, data_dir: str, *, names: bool = False
) -> Workspace:
    """Create a scratch workspace with a gold table built from the plays in `data_dir`."""
    workspace = Workspace.scratch(spark)
    workspace.gold.replace(build_gold_from_dir(spark, data_dir, names=names))
    return workspace


def save_untuned_models(
    workspace: Workspace, gold_df: DataFrame, *model_names: str
) -> Workspace:
    """Fit the named models on `gold_df` without tuning, save them and return the workspace."""
    fit_and_save(
        workspace, TrainingData.of(gold_df), settings_without_search(*model_names)
    )
    return workspace


def create_workspace_with_model(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scoring workspace with a logistic regression trained on the plays in `data_dir`."""
    gold_df = build_gold_from_dir(spark, data_dir)
    return save_untuned_models(Workspace.scratch(spark), gold_df, "logistic_regression")
