SELECT
    engagement_category, data_split, artist_name_first,
    count(*) AS song_count,
    sum(total_plays)::BIGINT AS total_plays,
    avg(final_engagement_score) AS avg_engagement
FROM ${gold_tracks}
GROUP BY CUBE (engagement_category, data_split, artist_name_first)
HAVING count(*) > 0
