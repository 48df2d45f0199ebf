WITH raw AS (
    SELECT
        *,
        track_uri IS NULL OR ts IS NULL OR ms_played IS NULL
            OR track_name IS NULL OR artist_name IS NULL AS incomplete,
        NOT incomplete AND ms_played NOT BETWEEN 0 AND 1800000 AS implausible
    FROM plays
)
SELECT
    count(*) AS initial_rows,
    count(*) FILTER (incomplete) AS critical_null_rows,
    count(*) FILTER (implausible) AS invalid_duration_rows,
    critical_null_rows + invalid_duration_rows AS removed_rows,
    100 * removed_rows / nullif(initial_rows, 0) AS removed_pct,
    initial_rows - removed_rows AS final_rows,
    count(DISTINCT track_uri) FILTER (NOT incomplete AND NOT implausible) AS gold_rows
FROM raw
