-- Cluster × nutritional status counts with both margins and the grand total.
SELECT cluster_id, metrics.estado_nutricional AS status,
       grouping(cluster_id) = 1 AS cluster_total, grouping(metrics.estado_nutricional) = 1 AS status_total,
       count(*) AS n
FROM checkins WHERE cluster_id IS NOT NULL
GROUP BY CUBE (cluster_id, metrics.estado_nutricional)
