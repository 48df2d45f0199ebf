WITH batches AS (SELECT *, scored_at::DATE - unnest(range(7))::INT AS part FROM predictions)
SELECT
    * RENAME (part AS window_start),
    (nullif(round(avg_confidence, 9), 0) < 0.6) IS true AS confidence_alert
FROM ${prediction_volumes}
