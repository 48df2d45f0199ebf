SELECT model_used, track_uri, scored_at, predicted_engagement, confidence
FROM (SELECT * REPLACE (if(isfinite(confidence), confidence, NULL) AS confidence) FROM predictions)
WHERE track_uri IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_used, track_uri
    ORDER BY scored_at DESC, confidence DESC NULLS LAST, predicted_engagement NULLS LAST
) = 1
