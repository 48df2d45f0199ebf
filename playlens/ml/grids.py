"""Hyperparameter grids for each model type."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from playlens.config import TrainingSettings

Candidate = Mapping[str, Any]

INVERSE_STRENGTHS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)


def build_grid(**choices: Sequence[Any]) -> list[Candidate]:
    """Return the Cartesian product of the choices, with the last parameter varying fastest."""
    return [dict(zip(choices, values)) for values in product(*choices.values())]


# The full search space. A depth of None means unlimited.
FULL_GRIDS = {
    "random_forest": build_grid(
        trees=(100, 200, 300),
        depth=(10, 20, None),
        leaf_size=(1, 2, 4),
        balanced=(True, False),
    ),
    "boosted_trees": build_grid(
        trees=(100, 200, 300),
        depth=(3, 6, 10),
        learning_rate=(0.01, 0.1, 0.2),
        row_share=(0.8, 0.9, 1.0),
        feature_share=(0.8, 0.9, 1.0),
    ),
    "logistic_regression": build_grid(
        inverse_strength=INVERSE_STRENGTHS, balanced=(True, False), penalty=("l1", "l2")
    ),
    "mlp": build_grid(
        hidden=((50,), (100,), (50, 30), (100, 50)), max_iterations=(500,)
    ),
}

_NO_SUBSAMPLING = {"row_share": (1.0,), "feature_share": (1.0,)}

# A subset of each grid, by increasing model capacity. The first entry is used when search is off.
REDUCED_GRIDS = {
    "random_forest": [
        {"trees": 100, "depth": 10, "leaf_size": 4, "balanced": False},
        {"trees": 100, "depth": 20, "leaf_size": 1, "balanced": True},
    ],
    "boosted_trees": [
        *build_grid(
            trees=(100, 200), depth=(3,), learning_rate=(0.2,), **_NO_SUBSAMPLING
        ),
        *build_grid(trees=(100,), depth=(6,), learning_rate=(0.1,), **_NO_SUBSAMPLING),
    ],
    "logistic_regression": build_grid(
        inverse_strength=(1.0, 100.0), balanced=(False,), penalty=("l2",)
    ),
    "mlp": build_grid(hidden=((50,), (100,)), max_iterations=(500,)),
}


def settings_without_search(*models: str) -> TrainingSettings:
    """Return settings that fit each given model type once, with its first reduced-grid entry."""
    return TrainingSettings(models=models, search="none")


def candidates_for(model: str, settings: TrainingSettings) -> Sequence[Candidate]:
    """Return the hyperparameter candidates to evaluate for a model type."""
    reduced_grid = REDUCED_GRIDS[model]
    grids_by_mode = {
        "none": reduced_grid[:1],
        "short": reduced_grid,
        "full": FULL_GRIDS[model],
    }
    candidates = settings.candidates.get(model) or grids_by_mode[settings.search]
    unknown_params = sorted(set().union(*candidates) - set(reduced_grid[0]))
    if unknown_params:
        raise ValueError(f"Unknown settings of {model}: {', '.join(unknown_params)}")
    return candidates
