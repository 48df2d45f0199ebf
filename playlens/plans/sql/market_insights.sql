WITH gold AS ${gold_tracks},
typical AS (
    SELECT
        avg(total_plays) AS avg_plays,
        quantile_cont(total_plays, 0.25) AS p25_plays,
        quantile_cont(total_plays, 0.5) AS median_plays,
        quantile_cont(total_plays, 0.75) AS p75_plays,
        quantile_cont(total_plays, 0.9) AS p90_plays
    FROM gold
)
SELECT
    *,
    (SELECT count(*) FROM gold WHERE total_plays > p75_plays) AS viral_potential_songs,
    (SELECT count(*) FROM gold WHERE total_plays < p25_plays) AS underperformed_songs
FROM typical
