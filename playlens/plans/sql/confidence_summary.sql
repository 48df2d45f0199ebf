SELECT
    model_used,
    count(*) AS prediction_count,
    avg(value) AS mean_confidence,
    median(value) AS median_confidence,
    stddev_pop(value) AS std_confidence,
    min(value) AS min_confidence,
    max(value) AS max_confidence,
    count(*) FILTER (value < 0.6) AS low_confidence_count,
    count(*) FILTER (value > 0.8) AS high_confidence_count
FROM ${confidences}
GROUP BY model_used
