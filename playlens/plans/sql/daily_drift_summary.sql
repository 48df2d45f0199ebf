SELECT
    batch_date,
    row_count,
    count(*) FILTER (drifted) AS drifted_features,
    coalesce(string_agg(feature, ',' ORDER BY feature_no) FILTER (drifted), '')
        AS features_with_drift,
    drifted_features > 0 AS drift_detected,
    avg(drift_score) AS overall_drift_score
FROM ${stream_feature_drift}
JOIN ${feature_names} USING (feature)
JOIN (SELECT batch_date, count(*) AS row_count FROM track_features GROUP BY 1) USING (batch_date)
GROUP BY batch_date, row_count
