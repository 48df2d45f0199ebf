SELECT
    track_uri,
    engagement_category,
    (1 + 3 * (row_number() OVER (class ORDER BY data_split, track_uri) - 1)
        // count(*) OVER class)::INT AS fold,
    count(*) OVER () / (count(DISTINCT engagement_category) OVER () * count(*) OVER class)
        AS class_weight
FROM ${gold_tracks}
WHERE data_split IN ('train', 'validation')
WINDOW class AS (PARTITION BY engagement_category)
