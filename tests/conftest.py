"""Shared fixtures for the Spark session, test data directories and trained models."""

import os
from pathlib import Path

import pytest

from playlens.config import TrainingSettings
from playlens.ml.examples import TrainingData
from playlens.ml.search import fit_models
from playlens.ml.store import ModelStore
from playlens.plans.inputs import build_gold_from_dir
from playlens.session import session_builder
from playlens.sources.workspace import Workspace
from tests import made_up

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Small models that trade some accuracy for fast training in tests.
SMALL_PARAM_GRIDS = {
    "random_forest": [{"trees": 30, "depth": 8, "leaf_size": 2}],
    "boosted_trees": [{"trees": 15, "depth": 5, "learning_rate": 0.5}],
    "logistic_regression": [{"inverse_strength": 1.0}],
    "mlp": [{"hidden": (20,), "max_iterations": 40}],
}


@pytest.fixture(scope="session")
def spark():
    # Disable partition coalescing so that small inputs span multiple partitions, like large ones.
    # Use a time zone with daylight saving time, which must not affect any result.
    # Generated code runs too briefly here to benefit from the JVM's optimizing compiler.
    session = (
        session_builder("playlens-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_folder(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_gold(spark, sample_dir):
    return build_gold_from_dir(spark, sample_dir, names=True)


@pytest.fixture(scope="session")
def training_data(sample_gold):
    return TrainingData.of(sample_gold)


@pytest.fixture(scope="session")
def compact_models(training_data):
    return fit_models(training_data, TrainingSettings(candidates=SMALL_PARAM_GRIDS))


@pytest.fixture(scope="session")
def saved_models(spark, compact_models, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    ModelStore(spark, path).save(compact_models)
    return path


@pytest.fixture
def deployed(spark, workspace, sample_gold, compact_models):
    """Return a workspace with the sample gold table and a logistic regression trained on it."""
    workspace.gold.replace(sample_gold)
    store = ModelStore(spark, workspace.models_path)
    store.save(model for model in compact_models if model.name == "logistic_regression")
    return workspace
