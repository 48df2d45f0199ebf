SELECT model_used, greatest(prob_high, prob_low, prob_medium) AS value
FROM predictions
WHERE isfinite(prob_high) AND isfinite(prob_low) AND isfinite(prob_medium)
