SELECT
    feature,
    avg(value) FILTER (is_reference) AS reference_mean,
    avg(value) FILTER (NOT is_reference) AS current_mean,
    stddev_samp(value) FILTER (is_reference) AS reference_std,
    coalesce(abs(current_mean - reference_mean) / nullif(reference_std, 0), 0) AS mean_shift,
    round(mean_shift, 9) > 0.15 AS drifted
FROM ${feature_names} LEFT JOIN ${drift_values} USING (feature)
GROUP BY feature
