WITH latest AS (
    SELECT
        *,
        round(baseline_accuracy - recent_accuracy, 9) AS fall,
        len([entry FOR entry IN drift_scores IF isfinite(entry.score) AND entry.score > 0.15])
            AS drifted
    FROM ${finite_log}
    QUALIFY row_number() OVER (PARTITION BY log_type ORDER BY logged_at DESC, log_no DESC) = 1
)
SELECT
    'performance_degradation' AS alert_type,
    if(fall > 0.10, 'critical', 'warning') AS severity,
    log_no,
    model_name,
    fall AS measured
FROM latest WHERE log_type = 'performance' AND fall > 0.05
UNION ALL
SELECT 'data_drift', 'warning', log_no, model_name, drifted
FROM latest WHERE log_type = 'drift' AND drifted > 0
UNION ALL
SELECT 'low_confidence', 'warning', log_no, model_name, avg_confidence
FROM latest WHERE log_type = 'predictions' AND avg_confidence < 0.6 AND avg_confidence <> 0
