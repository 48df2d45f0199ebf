WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_no))) FROM plays)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
),
sized AS (SELECT *, (SELECT count(*) FROM plays) AS all_rows FROM filled)
SELECT
    column_name,
    CASE
        WHEN column_name = 'ts' THEN 'timestamp_ntz'
        WHEN column_name = 'ms_played' THEN 'bigint'
        WHEN column_name IN ('shuffle', 'skipped') THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    non_null_count,
    all_rows - non_null_count AS missing_count,
    100 * missing_count / nullif(all_rows, 0) AS missing_pct,
    missing_count > 0 AS has_missing
FROM sized
