WITH days AS (SELECT list(DISTINCT batch_date) AS dates FROM track_features),
sides AS (
    SELECT *, unnest(if(is_reference, (SELECT dates FROM days), [batch_date])) AS part
    FROM ${drift_values}
),
cells AS (SELECT feature, unnest((SELECT dates FROM days)) AS part FROM ${feature_names})
SELECT
    part AS batch_date,
    feature,
    coalesce(current_values, 0) AS current_count,
    coalesce(distance, 0) AS drift_score,
    round(drift_score, 9) > 0.15 AS drifted
FROM cells LEFT JOIN ${sample_distances} USING (part, feature)
