WITH reasons AS (
    SELECT 'start' AS reason_kind, reason_start AS reason FROM plays
    UNION ALL
    SELECT 'end', reason_end FROM plays
)
SELECT
    reason_kind,
    (row_number() OVER (PARTITION BY reason_kind ORDER BY count(*) DESC, reason))::INT AS place,
    reason,
    count(*) AS play_count,
    100 * count(*) / (SELECT count(*) FROM plays) AS play_pct
FROM reasons
WHERE reason IS NOT NULL
GROUP BY reason_kind, reason
QUALIFY place <= 10
