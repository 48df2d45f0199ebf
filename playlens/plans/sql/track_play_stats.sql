SELECT
    track_uri,
    count(*) AS total_plays,
    min(ts) AS ts_min,
    max(ts) AS ts_max,
    min(year) AS year_min,
    max(year) AS year_max,
    avg(ms_played) AS ms_played_mean,
    median(ms_played::DOUBLE) AS ms_played_median,
    stddev_samp(ms_played) AS ms_played_std,
    min(ms_played) AS ms_played_min,
    max(ms_played) AS ms_played_max,
    avg(completion_rate) AS completion_rate_mean,
    median(completion_rate) AS completion_rate_median,
    stddev_samp(completion_rate) AS completion_rate_std,
    avg(individual_engagement_score) AS avg_individual_engagement,
    avg(skipped::INT) AS skip_rate,
    avg(shuffle::INT) AS shuffle_rate,
    avg(is_weekend::INT) AS weekend_listening_rate,
    count(DISTINCT platform) AS platform_diversity,
    count(DISTINCT reason_start) AS start_reason_diversity,
    stddev_samp(hour) AS hour_variability
FROM ${silver_plays}
GROUP BY track_uri
