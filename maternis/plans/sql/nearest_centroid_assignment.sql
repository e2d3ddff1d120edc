-- Nearest label centroid of every labelled vector (ties: smaller label), by brute force.
WITH pts AS (SELECT * FROM ({{vector_points}}) WHERE label IS NOT NULL),
dims AS (SELECT label, i, avg(vec[i]) AS c FROM pts, range(1, (SELECT max(len(vec)) FROM pts) + 1) r(i) GROUP BY label, i),
cents AS (SELECT label, list(c ORDER BY i) AS vec FROM dims GROUP BY label),
best AS (
  SELECT p.vec_id, arg_min(c.label, (list_distance(p.vec, c.vec), c.label)) AS assigned,
         min(list_distance(p.vec, c.vec)) AS distance
  FROM pts p, cents c GROUP BY p.vec_id
)
SELECT p.vec_id, p.label, b.assigned, b.distance, b.assigned <> p.label AS changed
FROM pts p JOIN best b ON b.vec_id = p.vec_id
