SELECT
    count(*) AS total_plays,
    count(DISTINCT track_uri) AS tracks,
    count(DISTINCT artist_name) AS artists,
    min(year(ts))::INT AS first_year,
    max(year(ts))::INT AS last_year,
    count(DISTINCT year(ts)) AS years,
    avg(ms_played) / 60000 AS mean_minutes,
    100 * mean_minutes / 3.5 AS completion_pct,
    100 * avg((NOT skipped)::INT) AS skip_resistance_pct,
    100 * avg((NOT shuffle)::INT) AS intentional_pct,
    (SELECT year FROM ${yearly_listening} ORDER BY play_count DESC, year LIMIT 1) AS peak_year,
    count(ts) / nullif(count(DISTINCT year(ts)), 0) AS mean_plays_per_year
FROM plays
