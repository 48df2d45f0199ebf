SELECT track_uri, track_name_first AS track_name, artist_name_first AS artist_name,
    final_engagement_score AS engagement_score, engagement_category,
    completion_rate_score AS completion_rate, skip_resistance_score AS skip_resistance,
    context_preference_score AS context_preference, total_plays, popularity_score, data_split
FROM ${gold_tracks}
