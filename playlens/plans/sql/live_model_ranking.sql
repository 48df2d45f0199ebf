SELECT
    model_used,
    live.accuracy,
    live.f1_macro,
    (row_number() OVER (
        ORDER BY round(live.accuracy, 9) DESC, list_pos NULLS LAST, model_used
    ))::INT AS accuracy_place,
    (row_number() OVER (
        ORDER BY round(live.f1_macro, 9) DESC, list_pos NULLS LAST, model_used
    ))::INT AS f1_place,
    avg(live.accuracy) OVER () AS mean_accuracy,
    if(isfinite(model_metrics.accuracy), model_metrics.accuracy, NULL) AS baseline_accuracy
FROM ${model_quality_metrics} AS live LEFT JOIN model_metrics ON model_name = model_used
