"""Job settings, with defaults that can be overridden from a YAML or JSON file."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

import yaml

from playlens.schemas import MODEL_NAMES

log = logging.getLogger(__name__)


def _require_choice(setting: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


@dataclass(frozen=True)
class EngagementSettings:
    """Settings for engagement scoring, label thresholds and train/validation/test splits."""

    song_ms: int = 210_000
    high_threshold: float = 0.75
    medium_threshold: float = 0.45
    train_years: tuple[int, ...] = tuple(range(2013, 2023))
    validation_years: tuple[int, ...] = (2023,)
    test_years: tuple[int, ...] = (2024,)

    def __post_init__(self) -> None:
        if self.song_ms <= 0:
            raise ValueError("engagement.song_ms must be positive")
        if self.medium_threshold > self.high_threshold:
            raise ValueError(
                "engagement.medium_threshold must not exceed high_threshold"
            )


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for model training, hyperparameter search and minimum quality thresholds.

    `search` selects each model's hyperparameter candidates: `none` fits one, `short` compares a
    few and `full` searches the whole grid. An entry in `candidates` overrides that model's list.
    `impute_from` selects the rows used for median imputation: `all` tracks or the `train` split.
    """

    models: tuple[str, ...] = MODEL_NAMES
    search: str = "short"
    candidates: Mapping[str, Sequence[Mapping[str, Any]]] = field(default_factory=dict)
    impute_from: str = "all"
    seed: int = 42
    min_accuracy: float = 0.85
    min_f1_macro: float = 0.80

    def __post_init__(self) -> None:
        if not self.models:
            raise ValueError("training.models must name at least one model")
        for name in (*self.models, *self.candidates):
            _require_choice("A model name", name, MODEL_NAMES)
        _require_choice("training.search", self.search, ("none", "short", "full"))
        _require_choice("training.impute_from", self.impute_from, ("all", "train"))


@dataclass(frozen=True)
class MonitoringSettings:
    """Settings for alert thresholds and the lookback window of the degradation check."""

    enabled: bool = True
    window_days: int = 7
    warning_drop: float = 0.05
    critical_drop: float = 0.10
    drift_threshold: float = 0.15
    low_confidence: float = 0.6
    confidence_drop: float = 0.10
    volume_change: float = 0.30

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("monitoring.window_days must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    `column_names` maps input columns to this project's names. `csv_line_breaks` allows multiline
    fields in CSV input, but prevents a file from being split across tasks.
    `track_buckets` is the number of buckets in the tables that input batches are merged into.
    """

    plays_path: str = "data/plays.csv"
    workspace: str = "workspace"
    column_names: Mapping[str, str] = field(default_factory=dict)
    csv_line_breaks: bool = True
    track_buckets: int = 16
    default_model: str = "best"
    evaluation_split: str = "test"
    engagement: EngagementSettings = field(default_factory=EngagementSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)
    monitoring: MonitoringSettings = field(default_factory=MonitoringSettings)


DEFAULTS = Settings()


def apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    """Return a copy of `settings` with `overrides` applied recursively; raise on unknown keys."""
    unknown_keys = sorted(
        set(overrides) - {setting.name for setting in fields(settings)}
    )
    if unknown_keys:
        raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
    changes = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current):
            changes[name] = apply_overrides(current, value or {})
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(settings, **changes)


def load_settings(path: str | None) -> Settings:
    """Load settings from a YAML or JSON file, falling back to the defaults if there is none."""
    if path is None:
        return DEFAULTS
    config_file = Path(path)
    if not config_file.exists():
        log.warning("No configuration at %s; using the defaults", path)
        return DEFAULTS
    parse = json.loads if config_file.suffix == ".json" else yaml.safe_load
    return apply_overrides(
        DEFAULTS, parse(config_file.read_text(encoding="utf-8")) or {}
    )
