WITH windows AS (
    SELECT
        log_no, model_name, logged_at,
        count(*) OVER week AS recent_records,
        avg(accuracy) OVER week AS recent_accuracy,
        count(*) OVER (PARTITION BY model_name ORDER BY logged_at) AS so_far
    FROM monitor_log
    WHERE log_type = 'predictions' AND model_name IS NOT NULL AND isfinite(accuracy)
    WINDOW week AS (
        PARTITION BY model_name ORDER BY logged_at
        RANGE (INTERVAL 7 DAY - INTERVAL 1 MICROSECOND) PRECEDING
    )
)
SELECT
    windows.* EXCLUDE (so_far),
    coalesce(accuracy, 0) AS baseline_accuracy,
    CASE
        WHEN so_far < 2 THEN 'insufficient_history'
        WHEN round(baseline_accuracy - recent_accuracy, 9) > 0.10 THEN 'critical'
        WHEN round(baseline_accuracy - recent_accuracy, 9) > 0.05 THEN 'warning'
        ELSE 'normal'
    END AS alert_level
FROM windows LEFT JOIN ${defined_metrics} USING (model_name)
