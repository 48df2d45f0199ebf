SELECT hour(ts)::INT AS hour, count(*) AS play_count, avg(ms_played) / 60000 AS mean_minutes
FROM plays
WHERE ts IS NOT NULL
GROUP BY 1
