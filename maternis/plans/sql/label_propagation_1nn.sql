-- Unlabelled vectors take the label of the nearest labelled vector (ties: smaller id), by brute force.
WITH pts AS ({{vector_points}}), best AS (
  SELECT u.vec_id, arg_min(l.vec_id, (list_distance(u.vec, l.vec), l.vec_id)) AS source_vec_id,
         min(list_distance(u.vec, l.vec)) AS distance
  FROM pts u, pts l WHERE u.label IS NULL AND l.label IS NOT NULL GROUP BY u.vec_id
)
SELECT vec_id, label, false AS propagated, CAST(NULL AS BIGINT) AS source_vec_id, CAST(NULL AS DOUBLE) AS distance
FROM pts WHERE label IS NOT NULL
UNION ALL
SELECT u.vec_id, l.label, true, b.source_vec_id, b.distance
FROM pts u LEFT JOIN best b ON b.vec_id = u.vec_id LEFT JOIN pts l ON l.vec_id = b.source_vec_id
WHERE u.label IS NULL
