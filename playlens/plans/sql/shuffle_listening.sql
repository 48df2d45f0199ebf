SELECT shuffle, count(*) AS play_count, avg(ms_played) / 60000 AS mean_minutes
FROM plays
WHERE shuffle IS NOT NULL
GROUP BY shuffle
