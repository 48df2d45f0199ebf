WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY model_used
            ORDER BY scored_at, track_uri, predicted_engagement, actual_engagement
        ) - 1 AS position,
        count(*) OVER (PARTITION BY model_used) AS n
    FROM ${labelled_pairs}
),
pairs AS (SELECT *, least(position // (n // 3), 2) + 1 AS part FROM numbered WHERE n >= 3)
SELECT
    model_used,
    sum(pair_count)::BIGINT AS pair_count,
    max(accuracy) FILTER (part = 1) AS accuracy_1,
    max(accuracy) FILTER (part = 2) AS accuracy_2,
    max(accuracy) FILTER (part = 3) AS accuracy_3,
    max(f1_macro) FILTER (part = 1) AS f1_macro_1,
    max(f1_macro) FILTER (part = 2) AS f1_macro_2,
    max(f1_macro) FILTER (part = 3) AS f1_macro_3,
    avg(accuracy) AS mean_accuracy,
    stddev_pop(accuracy) AS std_accuracy,
    avg(f1_macro) AS mean_f1,
    stddev_pop(f1_macro) AS std_f1,
    1 - (std_accuracy + std_f1) / 2 AS stability_score
FROM ${pair_quality}
GROUP BY model_used
