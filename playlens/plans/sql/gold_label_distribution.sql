WITH gold AS ${gold_tracks},
cells AS (
    SELECT data_split AS split, engagement_category AS category, count(*) AS tracks
    FROM gold
    GROUP BY CUBE (data_split, engagement_category)
)
SELECT
    coalesce(split, 'all') AS data_split,
    coalesce(category, 'all') AS engagement_category,
    tracks,
    100 * tracks / (SELECT count(*) FROM gold) AS pct_of_all,
    100 * tracks / (SELECT count(*) FROM gold WHERE split IS NULL OR gold.data_split = split)
        AS pct_of_split
FROM cells
WHERE tracks > 0
