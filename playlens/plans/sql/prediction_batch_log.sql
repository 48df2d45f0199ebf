WITH batches AS (SELECT *, scored_at::DATE AS part FROM predictions),
pairs AS (SELECT *, scored_at::DATE AS part FROM ${labelled_pairs})
SELECT
    volumes.* RENAME (part AS scored_date),
    coalesce(pair_count, 0) AS pair_count,
    accuracy, precision_weighted, recall_weighted, f1_weighted, f1_macro
FROM ${prediction_volumes} AS volumes LEFT JOIN ${pair_quality} USING (model_used, part)
