WITH pairs AS ${labelled_pairs},
cells AS (
    SELECT *, unnest(['High', 'Low', 'Medium']) AS predicted_engagement
    FROM (
        SELECT DISTINCT model_used, unnest(['High', 'Low', 'Medium']) AS actual_engagement
        FROM pairs
    )
)
SELECT cells.*, count(track_uri) AS pair_count
FROM cells LEFT JOIN pairs USING (model_used, actual_engagement, predicted_engagement)
GROUP BY ALL
