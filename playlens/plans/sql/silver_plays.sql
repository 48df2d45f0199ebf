WITH valid AS (
    SELECT
        row_no, track_uri, ts,
        coalesce(platform, 'unknown') AS platform,
        ms_played,
        regexp_replace(track_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS track_name,
        regexp_replace(artist_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS artist_name,
        regexp_replace(album_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS album_name,
        coalesce(reason_start, 'unknown') AS reason_start,
        coalesce(reason_end, 'unknown') AS reason_end,
        coalesce(shuffle, true) AS shuffle,
        coalesce(skipped, true) AS skipped
    FROM plays
    WHERE track_uri IS NOT NULL AND ts IS NOT NULL AND ms_played BETWEEN 0 AND 1800000
        AND track_name IS NOT NULL AND artist_name IS NOT NULL
)
SELECT
    *,
    year(ts)::INT AS year,
    month(ts)::INT AS month,
    (isodow(ts) - 1)::INT AS day_of_week,
    hour(ts)::INT AS hour,
    isodow(ts) >= 6 AS is_weekend,
    NOT shuffle AS is_intentional,
    reason_start IN ('clickrow', 'search', 'playlist') AS intentional_start,
    reason_end IN ('trackdone', 'endplay') AS natural_end,
    least(ms_played / 210000, 1) AS completion_rate,
    (NOT skipped)::INT AS skip_resistance,
    (NOT shuffle)::INT AS context_score,
    0.5e0 * completion_rate + 0.3e0 * skip_resistance + 0.2e0 * context_score
        AS individual_engagement_score
FROM valid
