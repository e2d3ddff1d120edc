-- Visits per year kept and removed at each cleaning step (missing measure, out of range).
WITH pq AS (
  SELECT CAST(regexp_extract(source_file, '^sisvan_gestante_([0-9]{4})[.]parquet$', 1) AS SMALLINT) AS ano,
         CAST(nu_peso AS DOUBLE) AS nu_peso, CAST(nu_altura AS DOUBLE) AS nu_altura, CAST(nu_imc AS DOUBLE) AS nu_imc,
         CAST(nu_imc_pre_gestacional AS DOUBLE) AS pre
  FROM nutrition_visits WHERE regexp_matches(source_file, '^sisvan_gestante_([0-9]{4})[.]parquet$')
), csv_num AS (
  SELECT CAST(regexp_extract(source_file, '^sisvan_estado_nutricional_([0-9]{4})[.]csv$', 1) AS SMALLINT) AS ano,
         TRY_CAST(replace(trim(nu_peso), ',', '.') AS DOUBLE) AS nu_peso,
         TRY_CAST(replace(trim(nu_altura), ',', '.') AS DOUBLE) AS nu_altura,
         TRY_CAST(replace(trim(ds_imc), ',', '.') AS DOUBLE) AS nu_imc,
         TRY_CAST(replace(trim(ds_imc_pre_gestacional), ',', '.') AS DOUBLE) AS pre
  FROM nutrition_csv
  WHERE regexp_matches(source_file, '^sisvan_estado_nutricional_([0-9]{4})[.]csv$')
    AND trim(ds_imc_pre_gestacional) IS NOT NULL AND trim(ds_imc_pre_gestacional) NOT IN ('', '0')
), visits AS (
  SELECT * FROM pq
  UNION ALL
  SELECT ano, CASE WHEN NOT (isnan(nu_peso) OR isinf(nu_peso)) THEN nu_peso END,
         CASE WHEN NOT (isnan(nu_altura) OR isinf(nu_altura)) THEN nu_altura END,
         CASE WHEN NOT (isnan(nu_imc) OR isinf(nu_imc)) THEN nu_imc END,
         CASE WHEN NOT (isnan(pre) OR isinf(pre)) THEN pre END
  FROM csv_num
), flagged AS (
  SELECT ano, (nu_peso IS NULL OR nu_altura IS NULL OR nu_imc IS NULL) AS missing,
         coalesce(nu_peso BETWEEN 30 AND 200 AND nu_altura BETWEEN 1.3 AND 2.2 AND nu_imc BETWEEN 10 AND 80
                  AND pre BETWEEN 10 AND 80, false) AS ok
  FROM visits WHERE ano BETWEEN 2014 AND 2016
)
SELECT ano, count(*) AS rows, count(*) FILTER (WHERE missing) AS missing_measure,
       count(*) FILTER (WHERE NOT missing AND NOT ok) AS out_of_range,
       count(*) - count(*) FILTER (WHERE missing) - count(*) FILTER (WHERE NOT missing AND NOT ok) AS kept
FROM flagged GROUP BY ano
