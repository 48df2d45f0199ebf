WITH calls AS (
    SELECT
        model_name, total_predictions,
        if(isfinite(avg_confidence) AND avg_confidence <> 0, avg_confidence, NULL) AS confidence,
        (epoch_us((SELECT max(logged_at) FROM monitor_log)) - epoch_us(logged_at))
            // (7 * 86400000000) AS week
    FROM monitor_log
    WHERE log_type = 'predictions' AND model_name IS NOT NULL
),
weeks AS (
    SELECT model_name, week AS weeks_back FROM calls
    UNION
    SELECT model_name, week - 1 FROM calls WHERE week > 0
)
SELECT
    model_name,
    weeks_back::INTEGER AS weeks_back,
    coalesce(sum(total_predictions) FILTER (week = weeks_back), 0)::BIGINT AS volume,
    coalesce(sum(total_predictions) FILTER (week = weeks_back + 1), 0)::BIGINT AS previous_volume,
    if(previous_volume > 0, (volume - previous_volume) / previous_volume, NULL) AS volume_change,
    avg(confidence) FILTER (week = weeks_back) AS week_confidence,
    avg(confidence) FILTER (week > weeks_back) AS earlier_confidence,
    coalesce(round(abs(volume_change), 9) > 0.3, false) AS volume_alert,
    coalesce(round(earlier_confidence - week_confidence, 9) > 0.1, false) AS confidence_drop_alert
FROM weeks JOIN calls USING (model_name)
GROUP BY model_name, weeks.weeks_back
