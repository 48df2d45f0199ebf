WITH tracks AS (
    SELECT
        track_uri,
        arg_min(track_name, row_no) AS track_name_first,
        arg_min(artist_name, row_no) AS artist_name_first,
        arg_min(album_name, row_no) FILTER (album_name IS NOT NULL) AS album_name_first,
        avg(completion_rate) AS completion_rate_score,
        avg(skip_resistance) AS skip_resistance_score,
        avg(context_score) AS context_preference_score,
        1 / (1 + coalesce(stddev_samp(completion_rate), 0)) AS consistency_score,
        count(DISTINCT platform) / max(count(DISTINCT platform)) OVER () AS platform_appeal_score,
        count(*) AS total_plays,
        ln(1 + count(*)) / ln(1 + max(count(*)) OVER ()) AS popularity_score,
        avg(is_weekend::INT) AS weekend_listening_rate,
        stddev_samp(hour) AS hour_variability,
        avg(ms_played) AS ms_played_mean,
        stddev_samp(ms_played) AS ms_played_std,
        stddev_samp(completion_rate) AS completion_rate_std,
        min(ts) AS ts_min,
        max(ts) AS ts_max
    FROM ${silver_plays}
    GROUP BY track_uri
),
weighted AS (
    SELECT
        *,
        0.35e0 * completion_rate_score + 0.25e0 * skip_resistance_score
            + 0.2e0 * context_preference_score + 0.1e0 * consistency_score
            + 0.1e0 * platform_appeal_score AS raw
    FROM tracks
),
scored AS (
    SELECT
        * EXCLUDE (raw),
        round((raw - min(raw) OVER ()) / nullif(max(raw) OVER () - min(raw) OVER (), 0), 9)
            AS final_engagement_score
    FROM weighted
)
SELECT
    *,
    CASE
        WHEN final_engagement_score >= 0.75 THEN 'High'
        WHEN final_engagement_score >= 0.45 THEN 'Medium'
        ELSE 'Low'
    END AS engagement_category,
    CASE
        WHEN year(ts_min) BETWEEN 2013 AND 2022 THEN 'train'
        WHEN year(ts_min) = 2023 THEN 'validation'
        WHEN year(ts_min) = 2024 THEN 'test'
        ELSE 'unknown'
    END AS data_split
FROM scored
