-- Visits, mean BMI and mean weight by trimester and recorded nutritional status (Parquet visits carry the week).
-- Means are rounded half-up from exact sums of hundredths (the measures have two decimals).
WITH kept AS (
  SELECT CASE WHEN nu_semana_gestacional <= 13 THEN '1º Trimestre' WHEN nu_semana_gestacional <= 27 THEN '2º Trimestre'
              ELSE '3º Trimestre' END AS trimestre,
         nullif(trim(ds_st_nutricional), '') AS estado_nutricional,
         CAST(nu_imc * 100 AS BIGINT) AS imc_c, CAST(nu_peso * 100 AS BIGINT) AS peso_c
  FROM nutrition_visits
  WHERE regexp_matches(source_file, '^sisvan_gestante_([0-9]{4})[.]parquet$') AND nu_semana_gestacional BETWEEN 1 AND 42
), sums AS (
  SELECT trimestre, estado_nutricional, count(*) AS n, sum(imc_c) AS si, count(imc_c) AS ni, sum(peso_c) AS sp,
         count(peso_c) AS np
  FROM kept GROUP BY ALL
)
SELECT trimestre, estado_nutricional, n,
       CASE WHEN ni > 0 THEN ((2 * si + ni) // (2 * ni)) / 100.0 END AS imc_medio,
       CASE WHEN np > 0 THEN ((2 * sp + 10 * np) // (20 * np)) / 10.0 END AS peso_medio_kg
FROM sums
