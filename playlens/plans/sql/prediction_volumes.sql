-- Expects `batches`: predictions with a column `part`.
SELECT
    model_used,
    part,
    count(*) AS total_predictions,
    avg(confidence) FILTER (isfinite(confidence)) AS avg_confidence,
    count(*) FILTER (isfinite(confidence) AND confidence < 0.6) AS low_confidence_count,
    count(*) FILTER (predicted_engagement = 'High') AS high_count,
    count(*) FILTER (predicted_engagement = 'Low') AS low_count,
    count(*) FILTER (predicted_engagement = 'Medium') AS medium_count
FROM batches
GROUP BY model_used, part
