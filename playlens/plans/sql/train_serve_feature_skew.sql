WITH gold AS (WITH plays AS (SELECT * FROM new_plays) SELECT * FROM ${gold_tracks}),
training AS (
    UNPIVOT gold ON COLUMNS('_score|plays|_rate|hour|ms_') INTO NAME feature VALUE trained
),
scoring AS (
    UNPIVOT ${scoring_features} ON COLUMNS(* EXCLUDE (track_uri)) INTO NAME feature VALUE served
),
gaps AS (
    SELECT *, if(abs(trained - served) < 0.000001, 0, abs(trained - served)) AS gap
    FROM training JOIN scoring USING (track_uri, feature)
)
SELECT
    feature,
    count(gap) AS compared_tracks,
    count(*) FILTER (gap > 0) AS differing_tracks,
    avg(trained) AS mean_training,
    avg(served) AS mean_scoring,
    avg(gap) AS mean_gap,
    max(gap) AS max_gap
FROM ${feature_names} LEFT JOIN gaps USING (feature)
GROUP BY feature
