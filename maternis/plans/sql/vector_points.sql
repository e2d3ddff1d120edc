-- Vectors without NULL elements whose length is the most frequent one (ties: the larger).
WITH ok AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vec, label FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
), mode_len AS (
  SELECT len(vec) AS l FROM ok GROUP BY len(vec) ORDER BY count(*) DESC, len(vec) DESC LIMIT 1
)
SELECT vec_id, vec, label FROM ok WHERE len(vec) = (SELECT l FROM mode_len)
