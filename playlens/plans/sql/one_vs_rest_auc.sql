WITH contests AS (
    SELECT
        model_used,
        actual_engagement,
        unnest(['High', 'Low', 'Medium']) AS class,
        unnest([prob_high, prob_low, prob_medium]) AS score
    FROM ${labelled_pairs}
    WHERE isfinite(prob_high) AND isfinite(prob_low) AND isfinite(prob_medium)
),
ranked AS (
    SELECT
        *,
        actual_engagement = class AS positive,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM contests
    WINDOW by_score AS (PARTITION BY model_used, class ORDER BY score)
),
areas AS (
    SELECT
        model_used,
        class,
        count(*) AS pair_count,
        count(*) FILTER (positive) AS positives,
        (sum(midrank) FILTER (positive) - positives * (positives + 1) / 2)
            / nullif(positives * (pair_count - positives), 0) AS area
    FROM ranked
    GROUP BY model_used, class
)
SELECT
    model_used,
    pair_count,
    max(area) FILTER (class = 'High') AS auc_high,
    max(area) FILTER (class = 'Low') AS auc_low,
    max(area) FILTER (class = 'Medium') AS auc_medium,
    (auc_high + auc_low + auc_medium) / 3 AS auc_ovr
FROM areas
GROUP BY model_used, pair_count
