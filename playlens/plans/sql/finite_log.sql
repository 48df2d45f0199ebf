SELECT * REPLACE (
    if(isfinite(avg_confidence), avg_confidence, NULL) AS avg_confidence,
    if(isfinite(accuracy), accuracy, NULL) AS accuracy,
    if(isfinite(f1_macro), f1_macro, NULL) AS f1_macro,
    if(isfinite(baseline_accuracy), baseline_accuracy, NULL) AS baseline_accuracy,
    if(isfinite(recent_accuracy), recent_accuracy, NULL) AS recent_accuracy
)
FROM monitor_log
