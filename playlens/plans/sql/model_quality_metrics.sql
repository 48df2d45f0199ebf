WITH pairs AS (SELECT *, 0 AS part FROM ${labelled_pairs})
SELECT
    * EXCLUDE (part, correct_count),
    round(accuracy, 9) >= 0.85 AND round(f1_macro, 9) >= 0.80 AS meets_criteria
FROM ${pair_quality}
