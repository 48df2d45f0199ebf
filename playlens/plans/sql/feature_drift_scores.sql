WITH sides AS (SELECT *, 0 AS part FROM ${drift_values})
SELECT
    feature,
    coalesce(reference_values, 0) AS reference_count,
    coalesce(current_values, 0) AS current_count,
    coalesce(distance, 0) AS drift_score,
    round(drift_score, 9) > 0.15 AS drifted
FROM ${feature_names} LEFT JOIN ${sample_distances} USING (feature)
