SELECT
    (row_number() OVER (
        ORDER BY round(avg(final_engagement_score), 9) DESC, artist_name_first
    ))::INT AS place,
    artist_name_first,
    avg(final_engagement_score) AS mean_score,
    count(*) AS tracks
FROM ${gold_tracks}
WHERE final_engagement_score IS NOT NULL
GROUP BY artist_name_first
QUALIFY place <= 10
