-- Top five qualifying municipalities (at least 20 classified check-ins) by share of each recorded cluster.
WITH locations AS ({{resolve_user_locations}}), rows AS (
  SELECT c.cluster_id, substr(l.ibge_code, 1, 6) AS municipio
  FROM checkins c JOIN pregnancies p ON p.pregnancy_id = c.pregnancy_id JOIN locations l ON l.user_id = p.user_id
  WHERE c.cluster_id IS NOT NULL AND l.status = 'found' AND l.ibge_code IS NOT NULL
), totals AS (
  SELECT municipio, count(*) AS total FROM rows GROUP BY municipio HAVING count(*) >= 20
), clusters AS (
  SELECT DISTINCT cluster_id FROM checkins WHERE cluster_id IS NOT NULL
), grid AS (
  SELECT k.cluster_id, t.municipio, t.total,
         100.0 * (SELECT count(*) FROM rows r WHERE r.municipio = t.municipio AND r.cluster_id = k.cluster_id) / t.total AS pct
  FROM clusters k, totals t
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY pct DESC, municipio) AS INTEGER) AS rank FROM grid
)
SELECT cluster_id, rank, municipio, total, pct FROM ranked WHERE rank <= 5
