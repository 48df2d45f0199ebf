WITH chosen AS (SELECT best_model FROM ${best_model_selection}),
answers AS (
    SELECT * FROM ${investment_recommendations}
    WHERE track_uri IS NOT NULL AND model_used = (FROM chosen)
    QUALIFY row_number() OVER (
        PARTITION BY track_uri
        ORDER BY scored_at DESC, confidence DESC NULLS LAST, predicted_engagement NULLS LAST
    ) = 1
)
SELECT
    track_uri,
    CASE
        WHEN answers.track_uri IS NULL THEN 'unscored'
        WHEN tracks.track_uri IS NULL THEN 'uncatalogued'
        ELSE 'scored'
    END AS coverage,
    (FROM chosen) AS model_used,
    track_name, artist_name, engagement_score, engagement_category,
    scored_at, predicted_engagement, confidence, investment_recommendation,
    CASE WHEN predicted_engagement IN ('High', 'Low', 'Medium')
        THEN predicted_engagement = engagement_category
    END AS labels_agree
FROM ${publish_dashboard_datasets} AS tracks FULL JOIN answers USING (track_uri)
