-- Frequencies and shares of the coded categorical visit features, missing included.
WITH f AS (
{{build_visit_features}}
), long AS (
  SELECT 'estado_nutricional_cod' AS feature, CAST(estado_nutricional_cod AS INTEGER) AS value FROM f
  UNION ALL SELECT 'raca_cor' AS feature, CAST(raca_cor AS INTEGER) AS value FROM f
  UNION ALL SELECT 'escolaridade' AS feature, CAST(escolaridade AS INTEGER) AS value FROM f
  UNION ALL SELECT 'flag_anti_hiv' AS feature, CAST(flag_anti_hiv AS INTEGER) AS value FROM f
  UNION ALL SELECT 'tem_dado_sia' AS feature, CAST(tem_dado_sia AS INTEGER) AS value FROM f
)
SELECT feature, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM long GROUP BY feature, value
