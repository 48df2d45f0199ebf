WITH latest AS (
    SELECT * FROM ${finite_log}
    WHERE model_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, log_type ORDER BY logged_at DESC, log_no DESC
    ) = 1
)
SELECT
    model_name,
    calls.log_no AS predictions_log_no,
    calls.avg_confidence,
    (nullif(calls.avg_confidence, 0) < 0.6) IS true AS confidence_alert,
    checks.log_no AS performance_log_no,
    round(checks.baseline_accuracy - checks.recent_accuracy, 9) AS accuracy_drop,
    CASE
        WHEN accuracy_drop > 0.10 THEN 'critical'
        WHEN accuracy_drop > 0.05 THEN 'warning'
        ELSE 'normal'
    END AS alert_level
FROM (SELECT * FROM latest WHERE log_type = 'predictions') AS calls
FULL JOIN (SELECT * FROM latest WHERE log_type = 'performance') AS checks USING (model_name)
