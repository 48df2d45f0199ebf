SELECT
    100 * avg((category = 'High')::INT) AS high_pct,
    100 * avg((category = 'Medium')::INT) AS medium_pct,
    100 * avg((category = 'Low')::INT) AS low_pct,
    count(*) FILTER (category = 'Low') * 50000 * 0.7e0 AS estimated_savings,
    avg(score) AS portfolio_score,
    1 - avg(score) AS portfolio_risk_score,
    1 - stddev_samp(score) AS portfolio_consistency,
    100 * stddev_samp(score) AS diversification_score,
    100 * avg(((score > 0.75) IS true)::INT) AS high_potential_pct,
    100 * avg(((score < 0.3) IS true)::INT) AS concentration_risk_pct,
    count(*) FILTER (score < 0.4) AS high_risk_songs,
    count(*) FILTER (score >= 0.4 AND score < 0.6) AS medium_risk_songs,
    count(*) FILTER (score >= 0.6) AS low_risk_songs,
    CASE
        WHEN avg(score) > 0.7 THEN 'Excellent portfolio - Continue current strategy'
        WHEN avg(score) > 0.6 THEN 'Good portfolio - Optimize medium performers'
        WHEN avg(score) > 0.5 THEN 'Average portfolio - Focus on high-potential tracks'
        ELSE 'Poor portfolio - Major strategy revision needed'
    END AS recommended_action
FROM (SELECT engagement_category AS category, final_engagement_score AS score FROM ${gold_tracks})
