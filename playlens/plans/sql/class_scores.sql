-- Expects `pairs` with a column `part`, which divides each model's pairs further.
WITH tallies AS (
    SELECT
        model_used, part, class,
        count(*) FILTER (actual_engagement = class AND predicted_engagement = class) AS hits,
        count(*) FILTER (actual_engagement = class) AS support,
        count(*) FILTER (predicted_engagement = class) AS answers
    FROM (SELECT *, unnest(['High', 'Low', 'Medium']) AS class FROM pairs)
    GROUP BY ALL
)
SELECT
    *,
    coalesce(hits / nullif(answers, 0), 0) AS class_precision,
    coalesce(hits / nullif(support, 0), 0) AS class_recall,
    2 * hits / (answers + support) AS class_f1
FROM tallies
WHERE answers + support > 0
