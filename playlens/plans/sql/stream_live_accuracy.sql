WITH pairs AS (SELECT *, scored_at::DATE AS part FROM ${labelled_pairs})
SELECT model_used, part AS scored_date, pair_count, correct_count, accuracy, f1_macro
FROM ${pair_quality}
