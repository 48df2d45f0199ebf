SELECT
    count(ms_played) AS durations,
    min(ms_played) AS min_ms,
    quantile_cont(ms_played, 0.25) AS q1_ms,
    quantile_cont(ms_played, 0.5) AS median_ms,
    avg(ms_played) AS mean_ms,
    quantile_cont(ms_played, 0.75) AS q3_ms,
    max(ms_played) AS max_ms,
    median_ms / 60000 AS median_minutes,
    mean_ms / 60000 AS mean_minutes,
    100 * avg(shuffle::INT) AS shuffle_pct,
    100 * avg(skipped::INT) AS skip_pct
FROM plays
