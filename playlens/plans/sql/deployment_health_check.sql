SELECT *, if(active_alerts = 0, 'healthy', 'warning') AS monitor_status
FROM (
    SELECT
        (SELECT count(*) FROM model_metrics) AS models_available,
        (SELECT best_model FROM ${best_model_selection}) AS default_model,
        count(*) FILTER (log_type = 'predictions') AS prediction_records,
        count(*) FILTER (log_type = 'drift') AS drift_checks,
        count(*) FILTER (log_type = 'performance') AS performance_checks,
        (SELECT count(*) FROM ${monitoring_alerts}) AS active_alerts
    FROM monitor_log
)
