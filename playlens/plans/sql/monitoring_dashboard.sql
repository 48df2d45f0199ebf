SELECT
    log_type,
    (row_number() OVER (PARTITION BY log_type ORDER BY logged_at DESC, log_no DESC))::INT
        AS recency,
    log_no, logged_at, model_name, total_predictions, avg_confidence, accuracy, recent_accuracy,
    count(*) OVER (PARTITION BY log_type) AS type_total,
    (SELECT count(*) FROM ${monitoring_alerts}) AS active_alerts
FROM ${finite_log}
QUALIFY recency
    <= CASE log_type WHEN 'predictions' THEN 10 WHEN 'performance' THEN 5 WHEN 'drift' THEN 3 END
