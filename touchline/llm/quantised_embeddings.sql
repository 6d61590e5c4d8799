-- The rows with a usable vector, which is given as whole numbers.
SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
FROM embeddings
WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
