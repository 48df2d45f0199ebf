SELECT
    total_plays,
    floor(round(100 * final_engagement_score, 9))::INT AS score_step,
    engagement_category,
    count(*) AS tracks,
    avg(final_engagement_score) AS mean_score
FROM ${gold_tracks}
WHERE final_engagement_score IS NOT NULL
GROUP BY ALL
