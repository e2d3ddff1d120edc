-- Share of each recorded cluster among classified check-ins of each year.
WITH c AS (
  SELECT CAST(year(response_date AT TIME ZONE 'UTC') AS INTEGER) AS year, cluster_id, count(*) AS n
  FROM checkins WHERE cluster_id IS NOT NULL GROUP BY ALL
)
SELECT year, cluster_id, n, 100.0 * n / sum(n) OVER (PARTITION BY year) AS pct FROM c
