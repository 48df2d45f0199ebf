SELECT
    track_uri, total_plays, ts_min, ts_max, final_engagement_score, engagement_category, data_split
FROM ${dated_gold}
