SELECT
    year(ts_min)::INT AS first_year,
    count(*) AS song_count,
    avg(final_engagement_score) AS avg_engagement,
    stddev_samp(final_engagement_score) AS engagement_std,
    avg(total_plays) AS avg_plays,
    count(*) FILTER (engagement_category = 'High') AS high_count,
    count(*) FILTER (engagement_category = 'Medium') AS medium_count,
    count(*) FILTER (engagement_category = 'Low') AS low_count,
    100 * high_count / song_count AS high_pct,
    100 * medium_count / song_count AS medium_pct,
    100 * low_count / song_count AS low_pct
FROM ${dated_gold}
GROUP BY 1
