WITH scores AS (
    SELECT
        engagement_category,
        final_engagement_score AS score,
        quantile_cont(score, 0.25) OVER label AS q1_score,
        quantile_cont(score, 0.5) OVER label AS median_score,
        quantile_cont(score, 0.75) OVER label AS q3_score,
        score < q1_score - 1.5 * (q3_score - q1_score) AS too_low,
        score > q3_score + 1.5 * (q3_score - q1_score) AS too_high
    FROM ${gold_tracks}
    WHERE final_engagement_score IS NOT NULL
    WINDOW label AS (PARTITION BY engagement_category)
)
SELECT
    engagement_category,
    count(*) AS tracks,
    q1_score, median_score, q3_score,
    least(min(score) FILTER (NOT too_low), q1_score) AS whisker_low,
    greatest(max(score) FILTER (NOT too_high), q3_score) AS whisker_high,
    count(*) FILTER (too_low OR too_high) AS outliers
FROM scores
GROUP BY engagement_category, q1_score, median_score, q3_score
