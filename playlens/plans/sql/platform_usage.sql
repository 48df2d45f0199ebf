SELECT
    platform,
    count(*) AS play_count,
    100 * count(*) / (SELECT count(*) FROM plays) AS play_pct,
    avg(ms_played) / 60000 AS mean_minutes,
    avg(skipped::INT) AS skip_rate,
    avg(shuffle::INT) AS shuffle_rate
FROM plays
WHERE platform IS NOT NULL
GROUP BY platform
