-- Size, share, measure means and deviations, and flag prevalence per recorded cluster.
SELECT cluster_id, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       avg(CAST(current_weight AS DOUBLE)) AS mean_weight, stddev_samp(CAST(current_weight AS DOUBLE)) AS std_weight,
       avg(CAST(calculated_imc AS DOUBLE)) AS mean_imc, stddev_samp(CAST(calculated_imc AS DOUBLE)) AS std_imc,
       avg(metrics.ganho_imc) AS mean_gain, 100.0 * avg(CAST(anti_hiv_flag AS DOUBLE)) AS pct_anti_hiv,
       100.0 * avg(CAST(had_new_complications AS DOUBLE)) AS pct_complications
FROM checkins WHERE cluster_id IS NOT NULL GROUP BY cluster_id
