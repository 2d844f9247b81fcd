WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, encode(coalesce(text, '')) AS content
    FROM documents),
windows AS (
    SELECT node, place, hex(content[place:place]) AS byte, content[place:place + 199] AS ahead
    FROM (SELECT *, unnest(range(octet_length(content))) + 1 AS place FROM numbered)),
judged AS (
    SELECT node, place, byte, octet_length(ahead) = 200
        AND ahead IN (SELECT ahead FROM windows GROUP BY ahead HAVING count(*) > 1) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY node ORDER BY place ROWS 199 PRECEDING) AS removed
    FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY node ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM numbered LEFT JOIN runs USING (node)
GROUP BY node, doc_id
