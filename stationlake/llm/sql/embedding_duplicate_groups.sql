WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, embedding::DOUBLE[] AS parts FROM embeddings),
usable AS MATERIALIZED (
    SELECT node, parts FROM numbered
    WHERE len([part FOR part IN parts IF isfinite(part)]) = len(parts)
        AND len([part FOR part IN parts IF part <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM usable a JOIN usable b ON a.node <> b.node
    WHERE CASE WHEN len(a.parts) = len(b.parts)
        THEN list_cosine_similarity(a.parts, b.parts) >= 0.95 END),
reached AS (
    SELECT node, vec_id FROM numbered
    UNION SELECT other, vec_id FROM reached JOIN links USING (node))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = numbered.node) AS n_links,
    component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN (SELECT node, min(vec_id) AS component_id FROM reached GROUP BY node) USING (node)
