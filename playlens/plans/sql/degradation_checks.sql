-- Expects `history`, and `clock` with the time of the check in `moment`.
WITH calls AS (
    SELECT
        *,
        accuracy IS NOT NULL AND logged_at > (SELECT moment FROM clock) - INTERVAL 7 DAY AS recent
    FROM history
    WHERE log_type = 'predictions' AND model_name IS NOT NULL
),
models AS (
    SELECT
        model_name,
        count(accuracy) AS history_records,
        count(*) FILTER (recent) AS recent_records,
        CASE
            WHEN history_records < 2 THEN 'insufficient_history'
            WHEN recent_records = 0 THEN 'no_recent_data'
            ELSE 'checked'
        END AS check_status
    FROM calls
    GROUP BY model_name
),
means AS (
    SELECT
        model_name,
        avg(accuracy) AS recent_accuracy,
        avg(f1_macro) AS recent_f1,
        avg(nullif(avg_confidence, 0)) AS recent_confidence
    FROM calls
    WHERE recent
    GROUP BY model_name
),
figures AS (
    SELECT
        model_name,
        'checked' AS check_status,
        coalesce(accuracy, 0) AS baseline_accuracy,
        recent_accuracy,
        round(baseline_accuracy - recent_accuracy, 9) AS accuracy_drop,
        coalesce(f1_macro, 0) AS baseline_f1,
        recent_f1,
        round(baseline_f1 - recent_f1, 9) AS f1_drop,
        recent_confidence,
        CASE
            WHEN accuracy_drop > 0.10 THEN 'critical'
            WHEN accuracy_drop > 0.05 THEN 'warning'
            ELSE 'normal'
        END AS alert_level
    FROM means LEFT JOIN ${defined_metrics} USING (model_name)
)
SELECT * FROM models LEFT JOIN figures USING (model_name, check_status)
