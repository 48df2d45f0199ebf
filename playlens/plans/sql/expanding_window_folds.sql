WITH numbered AS (
    SELECT
        track_uri,
        row_number() OVER (ORDER BY ts_min, track_uri) AS seq_no,
        count(*) OVER () AS n
    FROM ${dated_gold}
    WHERE data_split IN ('train', 'validation')
)
SELECT fold, track_uri, seq_no, if(seq_no <= n - (4 - fold) * (n // 4), 'fit', 'check') AS fold_role
FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM numbered)
WHERE n >= 4 AND seq_no <= n - (3 - fold) * (n // 4)
