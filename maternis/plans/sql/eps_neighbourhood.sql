-- Radius from the 5th percentile of fifth-neighbour distances, neighbour counts within it and core flags.
WITH pts AS ({{vector_points}}),
pairs AS (SELECT a.vec_id, b.vec_id AS other, list_distance(a.vec, b.vec) AS d FROM pts a, pts b),
fifth AS (
  SELECT vec_id, d FROM (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY d, other) AS r FROM pairs) WHERE r = 5
), eps AS (SELECT quantile_cont(d, 0.05) AS eps FROM fifth)
SELECT p.vec_id, (SELECT eps FROM eps) AS eps, count(*) FILTER (WHERE p.d <= (SELECT eps FROM eps)) AS neighbours,
       count(*) FILTER (WHERE p.d <= (SELECT eps FROM eps)) >= 5 AS core
FROM pairs p GROUP BY p.vec_id
