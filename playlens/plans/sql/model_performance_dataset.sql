WITH models AS (
    SELECT *, row_number() OVER (ORDER BY accuracy DESC, list_pos, model_name) = 1 AS is_best
    FROM ${defined_metrics}
),
entries AS (
    SELECT
        unnest(feature_importance, recursive := true),
        generate_subscripts(feature_importance, 1) AS stored_at
    FROM models
    WHERE is_best
),
leaders AS (
    SELECT * FROM entries
    WHERE feature IS NOT NULL AND isfinite(importance)
    ORDER BY importance DESC, stored_at
    LIMIT 10
),
names AS (SELECT string_agg(feature, ',' ORDER BY importance DESC, stored_at) FROM leaders)
SELECT
    * EXCLUDE (list_pos, feature_importance),
    if(is_best, coalesce((SELECT * FROM names), ''), NULL) AS top_features
FROM models
