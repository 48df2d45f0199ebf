WITH binned AS (
    SELECT track_uri, least(floor(round(30 * final_engagement_score, 9)), 29)::INT AS bin_no
    FROM ${gold_tracks}
    WHERE final_engagement_score IS NOT NULL
)
SELECT bin_no, bin_no / 30 AS bin_from, (bin_no + 1) / 30 AS bin_to, count(track_uri) AS tracks
FROM (SELECT unnest(range(30))::INT AS bin_no) LEFT JOIN binned USING (bin_no)
WHERE EXISTS (SELECT * FROM binned)
GROUP BY bin_no
