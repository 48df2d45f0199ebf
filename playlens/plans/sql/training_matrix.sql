WITH gold AS (
    SELECT
        track_uri, data_split, engagement_category,
        completion_rate_score, skip_resistance_score, context_preference_score,
        consistency_score, platform_appeal_score, total_plays,
        popularity_score, weekend_listening_rate, hour_variability,
        ms_played_mean, ms_played_std
    FROM ${gold_tracks}
)
SELECT
    track_uri,
    data_split,
    engagement_category,
    (dense_rank() OVER (ORDER BY engagement_category) - 1)::INT AS label,
    coalesce(
        COLUMNS('_score|plays|_rate|hour|ms_')::DOUBLE,
        median(COLUMNS('_score|plays|_rate|hour|ms_')::DOUBLE) OVER (),
        0
    )
FROM gold
QUALIFY data_split <> 'unknown'
