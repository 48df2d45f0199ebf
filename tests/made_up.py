"""Small synthetic test tables with deliberate data quality issues."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playlens import schemas
from playlens.operators.frames import create_local_frame

NAN, INF = math.nan, math.inf

SCHEMAS = {
    "plays": schemas.PLAYS,
    "new_plays": schemas.PLAYS,
    "play_files": schemas.PLAY_FILES,
    "track_features": schemas.TRACK_FEATURES,
    "predictions": schemas.PREDICTIONS,
    "ground_truth": schemas.GROUND_TRUTH,
    "monitor_log": schemas.MONITOR_LOG,
    "model_metrics": schemas.MODEL_METRICS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<array<bigint>>": pa.list_(pa.list_(pa.int64())),
    "struct<high:bigint,low:bigint,medium:bigint>": pa.struct(
        dict.fromkeys(("high", "low", "medium"), pa.int64())
    ),
    "array<struct<feature:string,score:double>>": pa.list_(
        pa.struct({"feature": pa.string(), "score": pa.float64()})
    ),
    "array<struct<feature:string,importance:double>>": pa.list_(
        pa.struct({"feature": pa.string(), "importance": pa.float64()})
    ),
}

EDGE_CASE_NAMES = (
    "Plain",
    "plain",
    "",
    " \t",
    "\u00a0Padded\u3000\n",
    "None",
    'Say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#1",
    "\uff5e wide",
    "\U0001f3bb" * 21,
)


def frame(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the given input table's schema. Omitted columns are null."""
    schema = SCHEMAS[table]
    return create_local_frame(
        spark, [[row.get(name) for name in schema] for row in rows], schema
    )


def write_file(path: Path, table: str, rows: Sequence[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_folder(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_play(row_no: int, track: str | None = "a", **overrides) -> dict:
    """Return a play record with valid defaults and `overrides` applied."""
    return {
        "row_no": row_no,
        "track_uri": track,
        "ts": datetime(2020, 5, 4, 12),
        "platform": "phone",
        "ms_played": 105_000,
        "track_name": "Song",
        "artist_name": "Artist",
        "album_name": "Album",
        "reason_start": "clickrow",
        "reason_end": "trackdone",
        "shuffle": False,
        "skipped": False,
        **overrides,
    }


def csv_text(
    rows: Iterable[Mapping], header: Iterable[str] = schemas.PLAY_FIELDS, **csv_options
) -> str:
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(buffer, list(header), extrasaction="ignore", **csv_options)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def exports(csv_texts: Iterable[str]) -> list[dict]:
    received_at = datetime(2025, 1, 6)
    return [
        {"file_id": file_id, "received_at": received_at, "csv_text": text}
        for file_id, text in enumerate(csv_texts, 1)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return rng.choice([None, NAN, INF, -INF, -0.0]) if rng.random() < 0.1 else value


def _sample_skewed_track(rng: random.Random, tracks: int) -> str | None:
    """Sample a track URI, returning the same hot key about a third of the time."""
    return rng.choices(["hot", None, "", f"t{rng.randrange(tracks)}"], [33, 3, 2, 62])[
        0
    ]


def make_edge_case_plays(rng: random.Random, count: int, tracks: int) -> list[dict]:
    rows = []
    for row_no in rng.sample(range(-count, 3 * count), count):
        # Some of these March timestamps do not exist in time zones with daylight saving time.
        start_date = datetime(
            rng.choice([2012, 2019, 2022, 2023, 2024, 2024, 2025]), 3, 9
        )
        boundary_ms = rng.choice([-1, 0, 210_000, 1_800_000, 1_800_001])
        row = make_play(
            row_no,
            _sample_skewed_track(rng, tracks),
            ts=start_date
            + timedelta(days=rng.randrange(5), hours=rng.choice([0, 2, 13, 23])),
            platform=rng.choice(["phone", "Phone", "web ", "unknown", ""]),
            ms_played=boundary_ms if rng.random() < 0.2 else rng.randrange(300_000),
            reason_start=rng.choice(["clickrow", "ClickRow", "search", *"abcdefghij"]),
            reason_end=rng.choice(["trackdone", "endplay ", "endplay"]),
            shuffle=rng.random() < 0.5,
            skipped=rng.random() < 0.3,
            **{name: rng.choice(EDGE_CASE_NAMES) for name in schemas.NAME_COLUMNS},
        )
        row.update({name: None for name in schemas.PLAY_FIELDS if rng.random() < 0.04})
        rows.append(row)
    return _with_duplicates(rng, rows)


def _make_edge_case_features(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(120):
        batch_date = date(2025, 1, rng.randint(6, 9))
        row = {
            name: _maybe_corrupt(rng, rng.choice([0.5, rng.random()]))
            for name in schemas.FEATURES
        }
        row.update(
            track_uri=_sample_skewed_track(rng, 50),
            batch_date=batch_date,
            total_plays=rng.randint(1, 4),
        )
        rows.append({**row, "popularity_score": None} if batch_date.day == 6 else row)
    return _with_duplicates(rng, [*rows, {"batch_date": date(2024, 12, 31)}])


def _make_edge_case_predictions(rng: random.Random) -> list[dict]:
    labels = [*schemas.LABELS, *schemas.LABELS, "high", None]
    rows = [
        {
            "track_uri": _sample_skewed_track(rng, 30),
            "scored_at": datetime(2024, 3, 8)
            + timedelta(hours=rng.choice([0, 23, 50, 51, 300])),
            "model_used": rng.choice(["mlp", "mlp", "MLP", "random_forest"]),
            "predicted_engagement": rng.choice(labels),
            "confidence": _maybe_corrupt(rng, rng.choice([0.35, 0.6, 0.7, 0.8, 0.81])),
            **{
                name: _maybe_corrupt(rng, rng.randrange(11) / 10)
                for name in schemas.PROBABILITY_COLUMNS
            },
        }
        for _ in range(250)
    ]
    null_prediction = {
        "track_uri": "unjudged",
        "scored_at": datetime(2024, 3, 9),
        "model_used": "silent",
    }
    uniform_prediction = {
        **null_prediction,
        "track_uri": "once",
        "model_used": "",
        "predicted_engagement": "Low",
    }
    uniform_prediction.update(
        dict.fromkeys(schemas.PROBABILITY_COLUMNS, 0.25), confidence=0.0
    )
    return [*_with_duplicates(rng, rows), null_prediction, uniform_prediction]


def _make_edge_case_ground_truth(rng: random.Random) -> list[dict]:
    labels = [*schemas.LABELS, *schemas.LABELS, "HIGH", "Low ", None]
    rows = [
        {
            "track_uri": _sample_skewed_track(rng, 40),
            "actual_engagement": rng.choice(labels),
        }
        for _ in range(60)
    ]
    return [
        *_with_duplicates(rng, rows),
        {"track_uri": "once", "actual_engagement": "Low"},
    ]


def _make_edge_case_log(rng: random.Random) -> list[dict]:
    start = datetime(2024, 3, 3, 2, 30)
    rows = [
        {
            "log_type": rng.choice(
                ["predictions"] * 4 + ["drift", "performance", "Drift"]
            ),
            # Many records share a timestamp or are exactly seven days apart.
            "logged_at": start
            + timedelta(rng.choice([0, 3, 7, 14, 21]), rng.randint(-1, 1)),
            "model_name": rng.choice(
                ["mlp", "mlp", "random_forest", "no_baseline", None]
            ),
            "total_predictions": rng.randrange(100),
            "avg_confidence": _maybe_corrupt(rng, rng.choice([0.0, 0.5, 0.59, 0.6])),
            "accuracy": _maybe_corrupt(rng, rng.uniform(0.8, 0.9)),
            "f1_macro": _maybe_corrupt(rng, rng.random()),
            "drift_scores": [
                {"feature": "f", "score": score} for score in (0.15, 0.2, NAN, INF)
            ],
            "baseline_accuracy": _maybe_corrupt(rng, 0.95),
            "recent_accuracy": rng.choice([0.9, 0.899, 0.85, 0.849]),
        }
        for _ in range(150)
    ]
    prediction_entry = {"log_type": "predictions", "logged_at": start, "accuracy": 0.5}
    rows += [
        {**prediction_entry, "model_name": name}
        for name in ("new", "retired", "retired")
    ]
    log_numbers = rng.sample(range(999), len(rows))
    return [{**row, "log_no": log_no} for row, log_no in zip(rows, log_numbers)]


def _make_edge_case_metrics() -> list[dict]:
    importances = [(name, 0.1 * (i % 3)) for i, name in enumerate(schemas.FEATURES)]
    importances += [(None, 0.9), ("undefined", NAN), ("endless", INF), ("absent", None)]
    tied_metrics = {"accuracy": 0.9, "f1_macro": 0.8, "f1_weighted": 0.9, "list_pos": 2}
    return [
        {**tied_metrics, "model_name": "random_forest"},
        {
            **tied_metrics,
            "model_name": "mlp",
            "feature_importance": importances,
            "auc_ovr": NAN,
        },
        {"model_name": "MLP", "list_pos": 1, "accuracy": INF, "f1_macro": NAN},
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with a hot key, nulls, duplicates, ties, and values exactly on every threshold."""
    rng = random.Random(seed)
    return {
        "plays": make_edge_case_plays(rng, 400, tracks=120),
        "new_plays": make_edge_case_plays(rng, 150, tracks=160),
        "track_features": _make_edge_case_features(rng),
        "predictions": _make_edge_case_predictions(rng),
        "ground_truth": _make_edge_case_ground_truth(rng),
        "monitor_log": _make_edge_case_log(rng),
        "model_metrics": _make_edge_case_metrics(),
    }
