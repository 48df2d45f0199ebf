"""Feature preparation for gold tracks: imputation, label encoding and scaling."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, expr, lit, stddev_pop, when

from playlens.config import DEFAULTS, TrainingSettings
from playlens.functions.numeric import finite_or_null, null_to_zero, has_variation
from playlens.operators.quantiles import summarize
from playlens.schemas import CATEGORY, FEATURES, LABELS, SPLIT, TRACK, InvalidInputError

log = logging.getLogger(__name__)

FITTING_SPLITS = ("train", "validation")


def usable_features(df: DataFrame) -> list[str]:
    """Return the model features present in `df`. Warn if some are missing; raise if all are."""
    missing = [name for name in FEATURES if name not in df.columns]
    if len(missing) == len(FEATURES):
        raise InvalidInputError(
            f"None of the feature columns is present: {', '.join(missing)}"
        )
    if missing:
        log.warning("Going on without the missing features %s", ", ".join(missing))
    return [name for name in FEATURES if name not in missing]


def fill_with_zero(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace null, NaN and infinite feature values with 0. Supports streaming DataFrames."""
    return df.withColumns(
        {name: null_to_zero(finite_or_null(name)) for name in features}
    )


def fill_with_medians(
    df: DataFrame, features: Sequence[str], reference_filter: Column | None = None
) -> DataFrame:
    """Cast features to double and impute null or non-finite values with the exact median.

    Medians are computed over rows matching `reference_filter` (all rows by default), and only for
    features with missing values. A feature with no median falls back to 0.
    """
    numeric_df = df.withColumns(
        {name: finite_or_null(col(name).cast("double")) for name in features}
    )
    row_count, *non_null_counts = numeric_df.agg(
        F.count("*"), *map(F.count, features)
    ).first()
    cols_to_impute = [
        name for name, count in zip(features, non_null_counts) if count < row_count
    ]
    if not cols_to_impute:
        return numeric_df
    reference_df = (
        numeric_df if reference_filter is None else numeric_df.filter(reference_filter)
    )
    long_df = reference_df.unpivot([], cols_to_impute, "feature", "value")
    medians = dict(summarize(long_df, ["feature"], "value", {"median": 0.5}).collect())
    return numeric_df.fillna({name: medians.get(name, 0.0) for name in cols_to_impute})


def training_matrix(
    gold: DataFrame, settings: TrainingSettings = DEFAULTS.training
) -> DataFrame:
    """Return the train, validation and test tracks with their labels and imputed features."""
    features = usable_features(gold)
    reference_filter = (
        col(SPLIT) == "train" if settings.impute_from == "train" else None
    )
    timestamp_cols = ["ts_min"] if "ts_min" in gold.columns else []
    return (
        fill_with_medians(gold, features, reference_filter)
        .filter(col(SPLIT).isin(*FITTING_SPLITS, "test"))
        .select(TRACK, SPLIT, CATEGORY, *timestamp_cols, *features)
    )


def label_code(gold: DataFrame) -> Column:
    """Encode the label as a zero-based index into the alphabetically sorted labels in `gold`."""
    label_rows = (
        gold.select(CATEGORY).filter(col(CATEGORY).isin(*LABELS)).distinct().collect()
    )
    return label_index(sorted(row[0] for row in label_rows), CATEGORY).alias("label")


def label_index(labels: Sequence[str], column: str) -> Column:
    """Return the zero-based index of the column's value in `labels`."""
    label_array = lit(list(labels)).cast("array<string>")
    return (array_position(label_array, col(column)) - 1).cast("int")


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation. Constant features are only centred."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Scaling | None":
        """Compute scaling statistics from imputed rows, or return `None` if `df` is empty."""
        value = col("value")
        statistics = (
            df.unpivot([], list(features), "feature", "value")
            .groupBy("feature")
            .agg(
                when(has_variation(value), avg(value))
                .otherwise(F.min(value))
                .alias("mean"),
                when(has_variation(value), stddev_pop(value))
                .otherwise(1.0)
                .alias("deviation"),
            )
            .collect()
        )
        if not statistics:
            return None
        return cls(
            {row.feature: row.mean for row in statistics},
            {row.feature: row.deviation for row in statistics},
        )

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaling":
        return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0))

    def sql(self, feature: str) -> str:
        """Return a SQL expression for the scaled feature."""
        return f"((`{feature}` - {self.means[feature]!r}D) / {self.deviations[feature]!r}D)"

    def columns(self, features: Sequence[str]) -> list[Column]:
        """Return the scaled feature columns, aliased to their original names."""
        return [expr(self.sql(name)).alias(name) for name in features]
