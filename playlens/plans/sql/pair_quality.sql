SELECT
    model_used,
    part,
    sum(support)::BIGINT AS pair_count,
    sum(hits)::BIGINT AS correct_count,
    sum(hits) / sum(support) AS accuracy,
    sum(class_precision * support) / sum(support) AS precision_weighted,
    sum(class_recall * support) / sum(support) AS recall_weighted,
    sum(class_f1 * support) / sum(support) AS f1_weighted,
    avg(class_f1) AS f1_macro
FROM ${class_scores}
GROUP BY model_used, part
