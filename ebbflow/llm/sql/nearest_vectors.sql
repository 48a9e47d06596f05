-- Every query against every other vector.
-- uses: finite_vectors
WITH whole AS (SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x)) AS steps FROM finite_vectors),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM whole q JOIN whole v ON q.vec_id % 20 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
