WITH variants AS (
    SELECT song_ms, unnest([70, 75, 80]) AS high_pct, unnest([40, 45, 50]) AS medium_pct
    FROM (SELECT unnest([180000, 210000, 240000]) AS song_ms)
),
weighted AS (
    SELECT
        song_ms,
        track_uri,
        0.35e0 * avg(least(ms_played / song_ms, 1)) + 0.25e0 * avg(skip_resistance)
            + 0.2e0 * avg(context_score)
            + 0.1e0 / (1 + coalesce(stddev_samp(least(ms_played / song_ms, 1)), 0))
            + 0.1e0 * count(DISTINCT platform) / max(count(DISTINCT platform)) OVER () AS raw
    FROM (SELECT *, unnest([180000, 210000, 240000]) AS song_ms FROM ${silver_plays})
    GROUP BY song_ms, track_uri
),
scored AS (
    SELECT
        song_ms,
        track_uri,
        round((raw - min(raw) OVER song) / nullif(max(raw) OVER song - min(raw) OVER song, 0), 9)
            AS score
    FROM weighted
    WINDOW song AS (PARTITION BY song_ms)
),
labelled AS (
    SELECT
        variants.*,
        gold.engagement_category AS usual,
        CASE
            WHEN score >= high_pct / 100 THEN 'High'
            WHEN score >= medium_pct / 100 THEN 'Medium'
            WHEN track_uri IS NOT NULL THEN 'Low'
        END AS category
    FROM variants
    LEFT JOIN scored USING (song_ms)
    LEFT JOIN ${gold_tracks} AS gold USING (track_uri)
)
SELECT
    song_ms, high_pct, medium_pct,
    count(*) FILTER (category = 'High') AS high_count,
    count(*) FILTER (category = 'Medium') AS medium_count,
    count(*) FILTER (category = 'Low') AS low_count,
    count(*) FILTER (category <> usual) AS changed_tracks
FROM labelled
GROUP BY ALL
