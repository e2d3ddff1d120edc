-- Cleaned 2014-2016 nutrition visits of both formats with codes, BMI gain and territory context.
WITH territory AS (
{{build_territory_risk}}
), pq AS (
  SELECT 'parquet' AS source, row_id,
         CAST(regexp_extract(source_file, '^sisvan_gestante_([0-9]{4})[.]parquet$', 1) AS SMALLINT) AS ano,
         nullif(trim(co_municipio_ibge), '') AS co_municipio_ibge,
         CAST(nu_peso AS DOUBLE) AS nu_peso, CAST(nu_altura AS DOUBLE) AS nu_altura, CAST(nu_imc AS DOUBLE) AS nu_imc,
         nullif(trim(ds_st_nutricional), '') AS ds_st_nutricional,
         CAST(nu_imc_pre_gestacional AS DOUBLE) AS nu_imc_pre_gestacional, co_raca_cor, nu_escolaridade
  FROM nutrition_visits WHERE regexp_matches(source_file, '^sisvan_gestante_([0-9]{4})[.]parquet$')
), csv_num AS (
  SELECT row_id, source_file, co_municipio_ibge, co_estado_nutri_adulto,
         TRY_CAST(replace(trim(nu_peso), ',', '.') AS DOUBLE) AS peso,
         TRY_CAST(replace(trim(nu_altura), ',', '.') AS DOUBLE) AS altura,
         TRY_CAST(replace(trim(ds_imc), ',', '.') AS DOUBLE) AS imc,
         TRY_CAST(replace(trim(ds_imc_pre_gestacional), ',', '.') AS DOUBLE) AS pre,
         TRY_CAST(trim(co_raca_cor) AS DOUBLE) AS raca, TRY_CAST(trim(co_escolaridade) AS DOUBLE) AS escol
  FROM nutrition_csv
  WHERE regexp_matches(source_file, '^sisvan_estado_nutricional_([0-9]{4})[.]csv$')
    AND trim(ds_imc_pre_gestacional) IS NOT NULL AND trim(ds_imc_pre_gestacional) NOT IN ('', '0')
), csv AS (
  SELECT 'csv' AS source, row_id,
         CAST(regexp_extract(source_file, '^sisvan_estado_nutricional_([0-9]{4})[.]csv$', 1) AS SMALLINT) AS ano,
         nullif(trim(co_municipio_ibge), '') AS co_municipio_ibge,
         CASE WHEN NOT (isnan(peso) OR isinf(peso)) THEN peso END AS nu_peso,
         CASE WHEN NOT (isnan(altura) OR isinf(altura)) THEN altura END AS nu_altura,
         CASE WHEN NOT (isnan(imc) OR isinf(imc)) THEN imc END AS nu_imc,
         nullif(trim(co_estado_nutri_adulto), '') AS ds_st_nutricional,
         CASE WHEN NOT (isnan(pre) OR isinf(pre)) THEN pre END AS nu_imc_pre_gestacional,
         TRY_CAST(trunc(CASE WHEN NOT (isnan(raca) OR isinf(raca)) THEN raca END) AS SMALLINT) AS co_raca_cor,
         TRY_CAST(trunc(CASE WHEN NOT (isnan(escol) OR isinf(escol)) THEN escol END) AS SMALLINT) AS nu_escolaridade
  FROM csv_num
), visits AS (
  SELECT * FROM pq UNION ALL SELECT * FROM csv
), clean AS (
  SELECT source, row_id, ano, ltrim(co_municipio_ibge, '0') AS s, nu_peso, nu_altura, nu_imc, nu_imc_pre_gestacional,
         nu_imc - nu_imc_pre_gestacional AS ganho_imc,
         CASE lower(trim(ds_st_nutricional))
           WHEN 'baixo peso' THEN 0 WHEN 'magreza' THEN 0 WHEN 'magreza grave' THEN 0 WHEN '1' THEN 0
           WHEN 'adequado ou eutrófico' THEN 1 WHEN 'eutrofico' THEN 1 WHEN 'eutrófico' THEN 1 WHEN 'adequado' THEN 1
           WHEN '2' THEN 1 WHEN 'sobrepeso' THEN 2 WHEN '3' THEN 2
           WHEN 'obesidade' THEN 3 WHEN 'obesidade grau i' THEN 3 WHEN 'obeso' THEN 3 WHEN '4' THEN 3
           WHEN 'obesidade grau ii' THEN 4 WHEN 'obesidade grau iii' THEN 5 END AS estado_nutricional_cod,
         CASE WHEN co_raca_cor NOT IN (0, 99) THEN co_raca_cor END AS raca_cor,
         CASE WHEN nu_escolaridade IN (0, 99) THEN NULL
              WHEN nu_escolaridade BETWEEN 1 AND 3 THEN 1 WHEN nu_escolaridade BETWEEN 4 AND 7 THEN 2
              WHEN nu_escolaridade BETWEEN 8 AND 10 THEN 3 WHEN nu_escolaridade BETWEEN 11 AND 14 THEN 4
              WHEN nu_escolaridade BETWEEN 15 AND 100 THEN 5 END AS escolaridade
  FROM visits
  WHERE ano BETWEEN 2014 AND 2016
    AND nu_peso BETWEEN 30 AND 200 AND nu_altura BETWEEN 1.3 AND 2.2
    AND nu_imc BETWEEN 10 AND 80 AND nu_imc_pre_gestacional BETWEEN 10 AND 80
), coded AS (
  SELECT *, lpad(CASE WHEN length(s) = 7 THEN substr(s, 1, 6) ELSE right(s, 6) END, 6, '0') AS municipio FROM clean
)
SELECT c.source, c.row_id, c.ano, c.municipio, c.nu_peso, c.nu_altura, c.nu_imc, c.nu_imc_pre_gestacional, c.ganho_imc,
       CAST(c.estado_nutricional_cod AS INTEGER) AS estado_nutricional_cod, CAST(c.raca_cor AS INTEGER) AS raca_cor,
       CAST(c.escolaridade AS INTEGER) AS escolaridade,
       t.sinan_sifilis_gest, t.sinan_toxo_gest, t.sinan_dengue, t.sinan_zika, t.sim_obitos_maternos, t.sia_consultas_prenatal,
       t.taxa_sifilis_gest, t.taxa_toxo_gest, t.taxa_mortalidade_materna, t.log_taxa_sifilis_gest, t.flag_vdrl,
       t.flag_anti_hiv, t.flag_ultrassom, t.tem_dado_sia, t.cnes_hospitais
FROM coded c LEFT JOIN territory t ON t.municipio = c.municipio AND t.ano = c.ano
