WITH numbers AS (
    SELECT track_uri, name, value
    FROM (SELECT track_uri, COLUMNS('_score|plays|_rate|hour|ms_')::DOUBLE FROM ${gold_tracks})
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (track_uri))))
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(*) AS tracks,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation
FROM numbers AS a JOIN numbers AS b USING (track_uri)
GROUP BY 1, 2
