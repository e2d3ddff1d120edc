-- Share of each race within each recorded cluster relative to its overall share.
WITH profiles AS ({{merge_profiles}}), rows AS (
  SELECT c.cluster_id, pr.race_color
  FROM checkins c JOIN pregnancies p ON p.pregnancy_id = c.pregnancy_id JOIN profiles pr ON pr.user_id = p.user_id
  WHERE c.cluster_id IS NOT NULL AND pr.race_color BETWEEN 1 AND 5
), counts AS (
  SELECT cluster_id, race_color, count(*) AS n FROM rows GROUP BY ALL
), shares AS (
  SELECT cluster_id, race_color, n, n / sum(n) OVER (PARTITION BY cluster_id) AS share_in_cluster,
         sum(n) OVER (PARTITION BY race_color) / sum(n) OVER () AS share_overall
  FROM counts
), ratios AS (
  SELECT *, share_in_cluster / share_overall AS ratio FROM shares
)
SELECT cluster_id, race_color, n, share_in_cluster, share_overall, ratio,
       CASE WHEN ratio > 1.15 THEN 'over' WHEN ratio < 0.85 THEN 'under' ELSE 'proportional' END AS band,
       row_number() OVER (PARTITION BY race_color ORDER BY ratio DESC, cluster_id) = 1 AND ratio > 1.15 AS most_over
FROM ratios
