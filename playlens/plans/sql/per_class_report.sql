WITH pairs AS (SELECT *, 0 AS part FROM ${labelled_pairs}),
classes AS ${class_scores}
SELECT model_used, class AS report_line, class_precision, class_recall, class_f1, support
FROM classes
UNION ALL
SELECT
    model_used, 'macro avg',
    avg(class_precision), avg(class_recall), avg(class_f1), sum(support)::BIGINT
FROM classes
GROUP BY model_used
UNION ALL
SELECT model_used, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, pair_count
FROM ${pair_quality}
