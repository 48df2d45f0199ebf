WITH extents AS (
    SELECT
        model_used,
        if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS lo,
        max(value) + margin AS hi,
        avg(value) AS mean_confidence
    FROM ${confidences}
    GROUP BY model_used
),
counts AS (
    SELECT
        model_used,
        least(floor(round(30 * (value - lo) / (hi - lo), 9)), 29)::INT AS bin_no,
        count(*) AS prediction_count
    FROM ${confidences} JOIN extents USING (model_used)
    GROUP BY ALL
)
SELECT
    model_used,
    bin_no,
    lo + bin_no * (hi - lo) / 30 AS bin_from,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_to,
    coalesce(prediction_count, 0) AS prediction_count,
    mean_confidence
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM extents)
LEFT JOIN counts USING (model_used, bin_no)
