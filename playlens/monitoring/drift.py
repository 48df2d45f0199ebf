"""Feature distribution drift relative to a reference sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    shiftrightunsigned,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playlens.config import DEFAULTS
from playlens.functions.numeric import (
    is_finite,
    null_to_zero,
    round_for_comparison,
    has_variation,
)
from playlens.operators.frames import create_local_frame, union_all
from playlens.operators.ordered import (
    running_total_over_slices,
    with_checkpointed_slices,
)
from playlens.schemas import FEATURES, SPLIT, TRACK, InvalidInputError

THRESHOLD = DEFAULTS.monitoring.drift_threshold
REFERENCE_SHARE = 0.8
# Compare values at the precision of the input features.
VALUE_DECIMALS = 6
# Each approximate CDF is off by at most 1/(2 * steps) + 1/accuracy, so the KS error is <= 0.005.
SKETCH_STEPS = 250
SKETCH_ACCURACY = 2_000

_HASH_RANGE = 2**32


def random_reference(gold: DataFrame, seed: int = DEFAULTS.training.seed) -> DataFrame:
    """Sample 80% of the tracks by key hash, so the result is independent of partitioning."""
    hash_fraction = shiftrightunsigned(xxhash64(lit(seed), TRACK), 32) / _HASH_RANGE
    return gold.filter(hash_fraction < REFERENCE_SHARE)


def reference_sample(gold: DataFrame, seed: int = DEFAULTS.training.seed) -> DataFrame:
    """Return the drift baseline: the train split, or a random sample if there is no split."""
    if SPLIT in gold.columns:
        return gold.filter(col(SPLIT) == "train")
    return random_reference(gold, seed)


def shared_features(reference: DataFrame, current: DataFrame) -> list[str]:
    """Return the model features present in both samples, in `FEATURES` order."""
    features = [
        name
        for name in FEATURES
        if name in reference.columns and name in current.columns
    ]
    if not features:
        raise InvalidInputError("The two samples have no feature column in common")
    return features


def _values(
    sample: DataFrame, features: Sequence[str], batch_cols: Sequence[str] = ()
) -> DataFrame:
    numeric_df = sample.select(
        *batch_cols, *[col(name).cast("double") for name in features]
    )
    unpivoted = numeric_df.unpivot(list(batch_cols), list(features), "feature", "value")
    return unpivoted.filter(is_finite("value"))


def value_counts(
    sample: DataFrame, features: Sequence[str], batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Count `rows` per batch, feature and value, which is sufficient for an exact KS distance."""
    rounded = F.round("value", VALUE_DECIMALS).alias("value")
    grouped = _values(sample, features, batch_cols).groupBy(
        *batch_cols, "feature", rounded
    )
    return grouped.agg(count("*").alias("rows"))


def ks_distances(
    reference_counts: DataFrame,
    current_counts: DataFrame,
    batch_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance per non-empty batch and feature.

    A batch's empirical CDF only steps at its own values, so its distance from the reference peaks
    at or just before one of them. All batches can therefore share one sorted copy of the
    reference instead of replicating it per batch.
    """
    reference = reference_counts.withColumnRenamed("rows", "reference")
    current = current_counts.withColumnRenamed("rows", "current").withColumn(
        "reference", lit(0)
    )
    slices = with_checkpointed_slices(
        union_all([reference, current]), "feature", "value"
    )
    is_current = isnotnull("current")
    cumulative = running_total_over_slices(
        slices, ["feature"], ["value"], "reference"
    ).filter(is_current)
    cumulative = running_total_over_slices(
        cumulative,
        ["feature", *batch_cols],
        ["value"],
        "current",
        summed_on=slices.filter(is_current),
    )

    def cdf_difference(suffix: str) -> Column:
        reference_cdf = try_divide(f"reference_{suffix}", "reference_total")
        return F.abs(col(f"current_{suffix}") / col("current_total") - reference_cdf)

    return cumulative.groupBy(*batch_cols, "feature").agg(
        F.max("current_total").alias("current_count"),
        F.max(greatest(cdf_difference("before"), cdf_difference("through"))).alias(
            "drift_score"
        ),
    )


def flag_drift(
    expected_rows: DataFrame, distances: DataFrame, threshold: float
) -> DataFrame:
    """Join distances to `expected_rows` and flag drift. The score is 0 if a sample is empty."""
    join_keys = [name for name in expected_rows.columns if name in distances.columns]
    scores = expected_rows.join(distances, join_keys, "left").fillna(
        0, ["current_count", "drift_score"]
    )
    return scores.withColumn("drifted", round_for_comparison("drift_score") > threshold)


def _feature_rows(sample: DataFrame, features: Sequence[str]) -> DataFrame:
    return create_local_frame(sample.sparkSession, zip(features), {"feature": "string"})


def drift_scores(
    reference: DataFrame, current: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return both sample sizes, the exact KS distance and a drift flag for each feature."""
    features = shared_features(reference, current)
    reference_sizes = _values(reference, features).groupBy("feature").count()
    expected_rows = (
        _feature_rows(reference, features)
        .join(reference_sizes, "feature", "left")
        .select("feature", null_to_zero("count").alias("reference_count"))
    )
    distances = ks_distances(
        value_counts(reference, features), value_counts(current, features)
    )
    return flag_drift(expected_rows, distances, threshold)


def drift_scores_per_batch(
    reference: DataFrame,
    current: DataFrame,
    batch_col: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute drift scores for each value of `batch_col`, including the batch's `row_count`."""
    features = shared_features(reference, current)
    batch_sizes = current.groupBy(batch_col).agg(count("*").alias("row_count"))
    expected_rows = batch_sizes.withColumn("feature", explode(lit(features)))
    current_counts = value_counts(current, features, [batch_col])
    distances = ks_distances(
        value_counts(reference, features), current_counts, [batch_col]
    )
    return flag_drift(expected_rows, distances, threshold)


def drift_verdicts(scores: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Summarize drift per batch, keeping the per-feature scores in `drift_scores`."""
    position = array_position(lit(list(FEATURES)), col("feature")).alias("position")
    entries = sort_array(
        collect_list(struct(position, "feature", "drift_score", "drifted"))
    )
    drifted_features = F.filter(entries, lambda entry: entry["drifted"])["feature"]

    def to_score_struct(entry: Column) -> Column:
        return struct(
            entry["feature"].alias("feature"), entry["drift_score"].alias("score")
        )

    return scores.groupBy(*batch_cols).agg(
        count_if("drifted").alias("drifted_features"),
        concat_ws(",", drifted_features).alias("features_with_drift"),
        bool_or("drifted").alias("drift_detected"),
        avg("drift_score").alias("overall_drift_score"),
        transform(entries, to_score_struct).alias("drift_scores"),
    )


def mean_shifts(
    reference: DataFrame, current: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute each feature's mean shift in reference standard deviations, a cheap drift metric."""
    features = shared_features(reference, current)
    stddev = stddev_samp("value") * has_variation("value").cast("int")
    reference_groups = _values(reference, features).groupBy("feature")
    current_groups = _values(current, features).groupBy("feature")
    mean_diff = F.abs(col("current_mean") - col("reference_mean"))
    shift = null_to_zero(try_divide(mean_diff, "reference_std"))
    reference_stats = reference_groups.agg(
        avg("value").alias("reference_mean"), stddev.alias("reference_std")
    )
    return (
        _feature_rows(reference, features)
        .join(reference_stats, "feature", "left")
        .join(current_groups.agg(avg("value").alias("current_mean")), "feature", "left")
        .select(
            "feature",
            "reference_mean",
            "current_mean",
            "reference_std",
            shift.alias("mean_shift"),
            (round_for_comparison(shift) > threshold).alias("drifted"),
        )
    )


def estimated_drift_scores(
    reference: DataFrame, current: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Approximate `drift_scores` to within 0.005 in one pass per sample, without shuffling values.

    The KS distance is computed between evenly spaced quantiles of the two samples.
    """
    features = shared_features(reference, current)
    fractions = ", ".join(
        f"{(step + 0.5) / SKETCH_STEPS}D" for step in range(SKETCH_STEPS)
    )
    quantiles = percentile_approx("value", expr(f"array({fractions})"), SKETCH_ACCURACY)

    def build_sketch(sample: DataFrame, count_col: str, sign: int) -> DataFrame:
        by_feature = _values(sample, features).groupBy("feature")
        summary = by_feature.agg(
            count("*").alias(count_col), quantiles.alias("quantiles")
        )
        points = explode("quantiles").alias("value")
        return summary.select("feature", count_col, points, lit(sign).alias("step"))

    sketches = [
        build_sketch(reference, "reference_count", 1),
        build_sketch(current, "current_count", -1),
    ]
    cumulative_window = Window.partitionBy("feature").orderBy(
        F.round("value", VALUE_DECIMALS)
    )
    has_both_samples = has_variation("step")
    distances = (
        union_all(sketches)
        .withColumn("lead", F.sum("step").over(cumulative_window))
        .groupBy("feature")
        .agg(
            F.max("reference_count").alias("reference_count"),
            F.max("current_count").alias("current_count"),
            when(has_both_samples, F.max(F.abs("lead")) / SKETCH_STEPS).alias(
                "drift_score"
            ),
        )
    )
    scores = (
        _feature_rows(reference, features).join(distances, "feature", "left").fillna(0)
    )
    return scores.withColumn("drifted", col("drift_score") > threshold)
