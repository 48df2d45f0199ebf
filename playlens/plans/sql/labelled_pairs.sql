SELECT predictions.*, actual_engagement
FROM predictions JOIN ground_truth USING (track_uri)
WHERE predicted_engagement IN ('High', 'Low', 'Medium')
    AND actual_engagement IN ('High', 'Low', 'Medium')
