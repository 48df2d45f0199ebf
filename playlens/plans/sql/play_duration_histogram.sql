WITH extent AS (
    SELECT
        if(min(ms_played) = max(ms_played), 30000, 0) AS margin,
        min(ms_played) - margin AS lo,
        max(ms_played) + margin AS hi,
        avg(ms_played) / 60000 AS mean_minutes
    FROM plays
),
bins AS (SELECT *, unnest(range(50))::INT AS bin_no FROM extent WHERE lo IS NOT NULL),
counts AS (
    SELECT
        least(50 * (ms_played - (SELECT lo FROM extent)) // (SELECT hi - lo FROM extent), 49)
            AS bin_no,
        count(*) AS play_count
    FROM plays
    WHERE ms_played IS NOT NULL
    GROUP BY 1
)
SELECT
    bins.bin_no,
    (lo + bins.bin_no * (hi - lo) / 50) / 60000 AS from_minutes,
    (lo + (bins.bin_no + 1) * (hi - lo) / 50) / 60000 AS to_minutes,
    coalesce(play_count, 0) AS play_count,
    mean_minutes
FROM bins LEFT JOIN counts USING (bin_no)
