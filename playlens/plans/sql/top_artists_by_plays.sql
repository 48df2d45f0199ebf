SELECT
    (row_number() OVER (ORDER BY count(*) DESC, artist_name))::INT AS place,
    artist_name,
    count(*) AS play_count,
    avg(ms_played) / 60000 AS mean_minutes,
    if(length(artist_name) > 20, left(artist_name, 20) || '...', artist_name) AS chart_label
FROM plays
WHERE artist_name IS NOT NULL
GROUP BY artist_name
QUALIFY place <= 15
