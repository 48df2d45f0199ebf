WITH samples AS (
    SELECT true AS is_reference, * FROM ${gold_tracks} WHERE data_split = 'train'
    UNION ALL BY NAME
    SELECT false AS is_reference, * FROM track_features
)
SELECT is_reference, batch_date, feature, value
FROM (
    UNPIVOT samples ON
        completion_rate_score, skip_resistance_score, context_preference_score,
        consistency_score, platform_appeal_score, total_plays,
        popularity_score, weekend_listening_rate, hour_variability,
        ms_played_mean, ms_played_std
    INTO NAME feature VALUE value
)
WHERE isfinite(value)
