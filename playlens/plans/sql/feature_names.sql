SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS feature_no
FROM (
    SELECT [
        'completion_rate_score', 'skip_resistance_score', 'context_preference_score',
        'consistency_score', 'platform_appeal_score', 'total_plays',
        'popularity_score', 'weekend_listening_rate', 'hour_variability',
        'ms_played_mean', 'ms_played_std'
    ] AS names
)
