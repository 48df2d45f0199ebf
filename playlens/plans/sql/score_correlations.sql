WITH names AS (
    SELECT feature AS column_name FROM ${feature_names}
    UNION ALL
    SELECT unnest(['completion_rate_std', 'final_engagement_score'])
)
SELECT
    column_name,
    coalesce(tracks, 0) AS track_count,
    correlation,
    (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, column_name))::INT AS place,
    place <= 10 AS in_top_ten,
    place >= 9 AS in_bottom_five
FROM names
LEFT JOIN ${column_correlations} ON column_a = column_name AND column_b = 'final_engagement_score'
