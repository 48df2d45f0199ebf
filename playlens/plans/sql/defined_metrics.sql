SELECT
    model_name,
    list_pos,
    feature_importance,
    if(isfinite(accuracy), accuracy, 0) AS accuracy,
    if(isfinite(precision_weighted), precision_weighted, 0) AS precision_weighted,
    if(isfinite(recall_weighted), recall_weighted, 0) AS recall_weighted,
    if(isfinite(f1_weighted), f1_weighted, 0) AS f1_weighted,
    if(isfinite(f1_macro), f1_macro, 0) AS f1_macro,
    if(isfinite(auc_ovr), auc_ovr, 0) AS auc_score
FROM model_metrics
