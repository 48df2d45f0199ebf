WITH chosen AS (
    SELECT [
        'completion_rate_score', 'skip_resistance_score', 'context_preference_score',
        'final_engagement_score'
    ] AS names
),
cells AS (
    SELECT column_a, unnest(names) AS column_b
    FROM (SELECT names, unnest(names) AS column_a FROM chosen)
)
SELECT column_a, column_b, correlation
FROM cells LEFT JOIN ${column_correlations} USING (column_a, column_b)
