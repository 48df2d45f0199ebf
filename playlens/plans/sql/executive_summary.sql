WITH best AS (
    SELECT * FROM ${defined_metrics} ORDER BY accuracy DESC, list_pos, model_name LIMIT 1
)
SELECT
    count(*) AS total_songs,
    coalesce(sum(total_plays), 0)::BIGINT AS total_plays,
    count(*) FILTER (engagement_category = 'High') AS high_count,
    count(*) FILTER (engagement_category = 'Medium') AS medium_count,
    count(*) FILTER (engagement_category = 'Low') AS low_count,
    100 * high_count / nullif(total_songs, 0) AS high_pct,
    100 * medium_count / nullif(total_songs, 0) AS medium_pct,
    100 * low_count / nullif(total_songs, 0) AS low_pct,
    avg(final_engagement_score) AS avg_engagement_score,
    avg(completion_rate_score) AS avg_completion_rate,
    avg(skip_resistance_score) AS avg_skip_resistance,
    count(*) FILTER (engagement_category = 'High' AND final_engagement_score > 0.8)
        AS high_investment,
    medium_count AS moderate_investment,
    low_count AS avoid_investment,
    high_count - high_investment AS additional_analysis,
    (SELECT model_name FROM best) AS best_model_name,
    (SELECT accuracy FROM best) AS best_model_accuracy,
    (SELECT f1_macro FROM best) AS best_model_f1,
    (SELECT count(*) FROM model_metrics) AS models_available
FROM ${gold_tracks}
