WITH both_tables AS (
    SELECT * REPLACE ([0, row_no] AS row_no) FROM plays
    UNION ALL
    SELECT * REPLACE ([1, row_no] AS row_no) FROM new_plays
),
gold AS (WITH plays AS (SELECT * FROM both_tables) SELECT * FROM ${gold_tracks}),
added AS (SELECT track_uri, count(*) AS added FROM ${stream_silver_plays} GROUP BY track_uri)
SELECT
    gold.*,
    coalesce(added.added, 0) AS added_plays,
    CASE added_plays WHEN 0 THEN 'kept' WHEN total_plays THEN 'inserted' ELSE 'updated' END
        AS change_kind
FROM gold LEFT JOIN added USING (track_uri)
