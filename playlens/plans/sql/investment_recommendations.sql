SELECT
    track_uri, scored_at, model_used, predicted_engagement, confidence,
    CASE
        WHEN predicted_engagement = 'High' AND confidence > 0.8 THEN 'High Investment Recommended'
        WHEN predicted_engagement = 'High' AND confidence > 0.6
            OR predicted_engagement = 'Medium' AND confidence > 0.7
            THEN 'Moderate Investment Recommended'
        WHEN predicted_engagement = 'Low' AND confidence > 0.8 THEN 'Avoid Investment'
        ELSE 'Additional Analysis Required'
    END AS investment_recommendation,
    1 - confidence AS risk_score,
    CASE
        WHEN confidence > 0.8 THEN 'High Confidence'
        WHEN confidence > 0.6 THEN 'Medium Confidence'
        ELSE 'Low Confidence'
    END AS confidence_category
FROM (SELECT * REPLACE (if(isfinite(confidence), confidence, NULL) AS confidence) FROM predictions)
