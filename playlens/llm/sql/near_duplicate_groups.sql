WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT doc_id,
           unnest(list_distinct(list_transform(
               range(1, greatest(len(words) - 3, 1) + 1),
               lambda place: array_to_string(words[place:place + 3], ' ')
           ))) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles
),
links AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM sized AS one
    JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
),
reachable(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, neighbour FROM reachable JOIN links ON links.doc_id = target
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(target) AS component_id,
       doc_id = min(target) AS kept
FROM reachable
GROUP BY doc_id
