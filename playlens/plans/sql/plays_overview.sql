SELECT
    count(*) AS total_rows,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(DISTINCT track_uri) AS tracks,
    count(DISTINCT artist_name) AS artists,
    count(DISTINCT album_name) AS albums
FROM plays
