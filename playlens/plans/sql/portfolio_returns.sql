WITH gold AS ${gold_tracks}
SELECT
    engagement_category,
    count(track_uri) AS tracks,
    100 * tracks / nullif(sum(tracks) OVER (), 0) AS current_pct,
    target_pct,
    current_pct - target_pct AS excess_pct,
    expected_roi,
    tracks * 50000e0 AS investment,
    investment * (expected_roi - 1) AS expected_gain
FROM (
    VALUES ('High', 40e0, 3.5e0), ('Medium', 45e0, 1.2e0), ('Low', 15e0, 0.3e0)
) AS assumptions (engagement_category, target_pct, expected_roi)
LEFT JOIN gold USING (engagement_category)
GROUP BY engagement_category, target_pct, expected_roi
