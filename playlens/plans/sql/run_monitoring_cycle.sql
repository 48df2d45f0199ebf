WITH batches AS (SELECT *, 0 AS part FROM predictions),
pairs AS (SELECT *, 0 AS part FROM ${labelled_pairs}),
clock AS (SELECT max(scored_at) AS moment FROM predictions),
logged AS (
    SELECT
        model_used AS model_name,
        (SELECT moment FROM clock) AS logged_at,
        total_predictions, avg_confidence, low_confidence_count, accuracy, f1_macro
    FROM ${prediction_volumes} LEFT JOIN ${pair_quality} USING (model_used, part)
),
history AS (
    SELECT * FROM ${finite_log}
    UNION ALL BY NAME
    SELECT *, 'predictions' AS log_type FROM logged
),
drift AS ${feature_drift_scores}
SELECT
    logged.* RENAME (logged_at AS cycle_at),
    check_status,
    accuracy_drop,
    alert_level,
    (SELECT count(*) FROM drift WHERE drifted) AS drifted_features,
    (SELECT avg(drift_score) FROM drift) AS overall_drift_score,
    (alert_level IN ('warning', 'critical')) IS true AS degradation_alert,
    EXISTS (SELECT * FROM drift WHERE drifted) AS drift_alert,
    (nullif(round(avg_confidence, 9), 0) < 0.6) IS true AS confidence_alert
FROM logged JOIN ${degradation_checks} USING (model_name)
