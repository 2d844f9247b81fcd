WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM numbered),
shingles AS (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
        lead(word, 3) OVER own, lead(word, 4) OVER own) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT node, doc_id FROM numbered
    UNION SELECT other, doc_id FROM reached JOIN links USING (node))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.node = numbered.node) AS n_shingles,
    component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN (SELECT node, min(doc_id) AS component_id FROM reached GROUP BY node) USING (node)
