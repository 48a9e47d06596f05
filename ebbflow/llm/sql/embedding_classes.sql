-- Every vector against every other, and the closure of the links.
-- uses: finite_vectors
WITH RECURSIVE
usable AS (FROM finite_vectors WHERE list_inner_product(embedding, embedding) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.vec_id != y.vec_id AND list_cosine_similarity(x.embedding, y.embedding) >= 0.9
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
