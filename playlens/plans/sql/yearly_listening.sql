SELECT
    year(ts)::INT AS year,
    count(*) AS play_count,
    100 * count(*) / (SELECT count(*) FROM plays) AS play_pct,
    100 * avg(skipped::INT) AS skip_pct
FROM plays
WHERE ts IS NOT NULL
GROUP BY 1
