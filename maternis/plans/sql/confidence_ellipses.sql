-- 95 % ellipse per label in the plane of the first two coordinates (closed-form 2×2 eigenvalues).
WITH pts AS (SELECT label, vec[1] AS x, vec[2] AS y FROM ({{vector_points}}) WHERE label IS NOT NULL),
m AS (
  SELECT label, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, var_samp(x) AS vx, var_samp(y) AS vy,
         covar_samp(x, y) AS cxy
  FROM pts GROUP BY label HAVING count(*) >= 2
), e AS (
  SELECT *, (vx + vy) / 2 AS half, sqrt(((vx - vy) / 2) ^ 2 + cxy ^ 2) AS root FROM m
), a AS (
  SELECT *, CASE WHEN root = 0 THEN 0.0 ELSE degrees(atan2(2 * cxy, vx - vy) / 2) END AS angle FROM e
)
SELECT label, n, mean_x, mean_y, 2.4477 * sqrt(half + root) AS semi_major, 2.4477 * sqrt(greatest(half - root, 0.0)) AS semi_minor,
       CASE WHEN angle = -90.0 THEN 90.0 ELSE angle END AS angle_deg
FROM a
