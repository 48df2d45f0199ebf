WITH cells AS (
    SELECT feature, unnest(['High', 'Medium', 'Low']) AS engagement_category
    FROM ${feature_names}
    WHERE feature LIKE '%score'
),
scores AS (UNPIVOT ${gold_tracks} ON COLUMNS('_score') INTO NAME feature VALUE value)
SELECT
    feature,
    engagement_category,
    count(value) AS tracks,
    coalesce(avg(value), 0) AS mean_value,
    median(value) AS median_value,
    stddev_samp(value) AS std_value
FROM cells LEFT JOIN scores USING (feature, engagement_category)
GROUP BY ALL
