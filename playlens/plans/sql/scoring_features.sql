SELECT
    track_uri,
    least(coalesce(avg(ms_played), 0) / 210000, 1) AS completion_rate_score,
    avg((skipped IS NOT true)::INT) AS skip_resistance_score,
    avg((shuffle IS false)::INT) AS context_preference_score,
    coalesce(1 / (1 + coalesce(stddev_samp(ms_played), 0) / nullif(avg(ms_played), 0)), 0)
        AS consistency_score,
    least(count(DISTINCT platform) / 6, 1) AS platform_appeal_score,
    count(*) AS total_plays,
    ln(1 + count(*)) / ln(1 + max(count(*)) OVER ()) AS popularity_score,
    count(*) FILTER (isodow(ts) >= 6) / count(*) AS weekend_listening_rate,
    coalesce(stddev_samp(hour(ts)), 0) AS hour_variability,
    coalesce(avg(ms_played), 0) AS ms_played_mean,
    coalesce(stddev_samp(ms_played), 0) AS ms_played_std
FROM new_plays
WHERE track_uri IS NOT NULL AND (ms_played < 0) IS NOT true
GROUP BY track_uri
