-- Interquartile bounds (factor 2), falling back to the 1st/99th percentiles, over median-filled features.
WITH f AS (
{{build_visit_features}}
), imp AS (
  SELECT coalesce(CAST(nu_peso AS DOUBLE), (SELECT quantile_cont(nu_peso, 0.5) FROM f)) AS nu_peso, coalesce(CAST(nu_altura AS DOUBLE), (SELECT quantile_cont(nu_altura, 0.5) FROM f)) AS nu_altura, coalesce(CAST(nu_imc AS DOUBLE), (SELECT quantile_cont(nu_imc, 0.5) FROM f)) AS nu_imc, coalesce(CAST(nu_imc_pre_gestacional AS DOUBLE), (SELECT quantile_cont(nu_imc_pre_gestacional, 0.5) FROM f)) AS nu_imc_pre_gestacional, coalesce(CAST(ganho_imc AS DOUBLE), (SELECT quantile_cont(ganho_imc, 0.5) FROM f)) AS ganho_imc, coalesce(CAST(log_taxa_sifilis_gest AS DOUBLE), (SELECT quantile_cont(log_taxa_sifilis_gest, 0.5) FROM f)) AS log_taxa_sifilis_gest, coalesce(CAST(cnes_hospitais AS DOUBLE), (SELECT quantile_cont(cnes_hospitais, 0.5) FROM f)) AS cnes_hospitais FROM f
), long AS (
  SELECT 'nu_peso' AS feature, nu_peso AS v FROM imp WHERE nu_peso IS NOT NULL
  UNION ALL SELECT 'nu_altura' AS feature, nu_altura AS v FROM imp WHERE nu_altura IS NOT NULL
  UNION ALL SELECT 'nu_imc' AS feature, nu_imc AS v FROM imp WHERE nu_imc IS NOT NULL
  UNION ALL SELECT 'nu_imc_pre_gestacional' AS feature, nu_imc_pre_gestacional AS v FROM imp WHERE nu_imc_pre_gestacional IS NOT NULL
  UNION ALL SELECT 'ganho_imc' AS feature, ganho_imc AS v FROM imp WHERE ganho_imc IS NOT NULL
  UNION ALL SELECT 'log_taxa_sifilis_gest' AS feature, log_taxa_sifilis_gest AS v FROM imp WHERE log_taxa_sifilis_gest IS NOT NULL
  UNION ALL SELECT 'cnes_hospitais' AS feature, cnes_hospitais AS v FROM imp WHERE cnes_hospitais IS NOT NULL
), q AS (
  SELECT feature, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
         quantile_cont(v, 0.99) AS p99
  FROM long GROUP BY feature
), bounds AS (
  SELECT feature, CASE WHEN q3 - q1 > 0 THEN 'iqr' ELSE 'percentile' END AS rule,
         CASE WHEN q3 - q1 > 0 THEN q1 - 2 * (q3 - q1) ELSE p01 END AS lower,
         CASE WHEN q3 - q1 > 0 THEN q3 + 2 * (q3 - q1) ELSE p99 END AS upper
  FROM q WHERE q3 - q1 > 0 OR p01 <> p99
)
SELECT b.feature, b.rule, b.lower, b.upper, count(*) FILTER (WHERE l.v < b.lower OR l.v > b.upper) AS capped
FROM bounds b JOIN long l ON l.feature = b.feature GROUP BY b.feature, b.rule, b.lower, b.upper
