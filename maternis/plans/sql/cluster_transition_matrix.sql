-- Transitions between consecutive classified check-ins of a pregnancy, with row shares.
WITH moves AS (
  SELECT lag(cluster_id) OVER (PARTITION BY pregnancy_id ORDER BY response_date, checkin_id) AS from_cluster,
         cluster_id AS to_cluster
  FROM checkins WHERE cluster_id IS NOT NULL
), counted AS (
  SELECT from_cluster, to_cluster, count(*) AS n FROM moves WHERE from_cluster IS NOT NULL GROUP BY ALL
)
SELECT from_cluster, to_cluster, n, n / sum(n) OVER (PARTITION BY from_cluster) AS row_share FROM counted
