-- The vectors all of whose components are finite numbers, in double precision.
SELECT vec_id, embedding::DOUBLE[] AS embedding
FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
