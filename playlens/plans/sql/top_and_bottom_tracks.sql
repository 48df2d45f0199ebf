WITH scored AS (
    SELECT
        track_uri, track_name_first, artist_name_first, final_engagement_score, total_plays,
        engagement_category
    FROM ${gold_tracks}
    WHERE final_engagement_score IS NOT NULL
)
SELECT
    'top' AS list_name,
    (row_number() OVER (ORDER BY final_engagement_score DESC, track_uri))::INT AS place,
    *
FROM scored QUALIFY place <= 20
UNION ALL
SELECT 'bottom', (row_number() OVER (ORDER BY final_engagement_score, track_uri))::INT AS place, *
FROM scored QUALIFY place <= 10
