SELECT
    coalesce(earlier.engagement_category, 'none') AS category_before,
    later.engagement_category AS category_after,
    count(*) AS tracks,
    count(*) FILTER (added_plays > 0) AS replayed_tracks,
    avg(earlier.final_engagement_score) AS mean_score_before,
    avg(later.final_engagement_score) AS mean_score_after
FROM ${gold_incremental_merge} AS later LEFT JOIN ${gold_tracks} AS earlier USING (track_uri)
GROUP BY ALL
