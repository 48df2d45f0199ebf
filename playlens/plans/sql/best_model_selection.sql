WITH choices AS (
    SELECT
        model_name AS best_model,
        round(0.4e0 * accuracy + 0.4e0 * f1_macro + 0.2e0 * f1_weighted, 9) AS composite,
        accuracy >= 0.85 AND f1_macro >= 0.80 AS meets_criteria,
        false AS is_fallback,
        list_pos
    FROM ${defined_metrics}
    WHERE composite > 0
    UNION ALL
    SELECT 'random_forest', 0, false, true, NULL
)
SELECT * EXCLUDE (list_pos) FROM choices ORDER BY composite DESC, list_pos, best_model LIMIT 1
