-- Territory risk per (municipality, year): spine from prenatal procedures, four systems aggregated and joined.
WITH proc AS (
  SELECT ltrim(nullif(trim(pa_munpcn), ''), '0') AS s,
         CAST(regexp_extract(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 2) AS SMALLINT) AS ano,
         pa_proc_id, pa_qtdapr
  FROM procedures
  WHERE regexp_matches(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$')
    AND pa_sexo IN ('F', '3')
    AND pa_proc_id IN ('0301010072', '0202050025', '0214010015', '0209010061', '0209010070', '0202010597', '0202010201')
), proc_agg AS (
  SELECT lpad(CASE WHEN length(s) = 7 THEN substr(s, 1, 6) ELSE right(s, 6) END, 6, '0') AS municipio, ano,
         CAST(coalesce(sum(pa_qtdapr) FILTER (WHERE pa_proc_id = '0301010072'), 0) AS BIGINT) AS sia_consultas_prenatal,
         CAST(coalesce(sum(pa_qtdapr) FILTER (WHERE pa_proc_id = '0202050025'), 0) AS BIGINT) AS sia_vdrl,
         CAST(coalesce(sum(pa_qtdapr) FILTER (WHERE pa_proc_id = '0214010015'), 0) AS BIGINT) AS sia_anti_hiv,
         CAST(coalesce(sum(pa_qtdapr) FILTER (WHERE pa_proc_id IN ('0209010061', '0209010070')), 0) AS BIGINT) AS sia_ultrassom,
         CAST(coalesce(sum(pa_qtdapr) FILTER (WHERE pa_proc_id = '0202010597'), 0) AS BIGINT) AS sia_glicemia,
         CAST(coalesce(sum(pa_qtdapr) FILTER (WHERE pa_proc_id = '0202010201'), 0) AS BIGINT) AS sia_toxo_exame
  FROM proc WHERE s IS NOT NULL GROUP BY ALL
), notif AS (
  SELECT ltrim(nullif(trim(id_municip), ''), '0') AS s,
         CAST(regexp_extract(source_file, '^SINAN_([A-Z]{4})_([0-9]{4})[.]parquet$', 2) AS SMALLINT) AS ano, agravo
  FROM notifications
  WHERE regexp_matches(source_file, '^SINAN_([A-Z]{4})_([0-9]{4})[.]parquet$')
    AND (regexp_extract(source_file, '^SINAN_([A-Z]{4})_', 1) NOT IN ('DENG', 'ZIKA', 'CHIK', 'HEPA')
         OR cs_gestant IN (1, 2, 3, 4))
), notif_agg AS (
  SELECT lpad(CASE WHEN length(s) = 7 THEN substr(s, 1, 6) ELSE right(s, 6) END, 6, '0') AS municipio, ano,
         count(*) FILTER (WHERE agravo = 'SIFG') AS sinan_sifilis_gest, count(*) FILTER (WHERE agravo = 'SIFC') AS sinan_sifilis_cong,
         count(*) FILTER (WHERE agravo = 'TOXG') AS sinan_toxo_gest, count(*) FILTER (WHERE agravo = 'DENG') AS sinan_dengue,
         count(*) FILTER (WHERE agravo = 'ZIKA') AS sinan_zika, count(*) FILTER (WHERE agravo = 'HEPA') AS sinan_hepatite,
         count(*) FILTER (WHERE agravo = 'CHIK') AS sinan_chik
  FROM notif WHERE s IS NOT NULL GROUP BY ALL
), deaths AS (
  SELECT ltrim(nullif(trim(codmunres), ''), '0') AS s,
         CAST(regexp_extract(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})[.]parquet$', 2) AS SMALLINT) AS ano, causabas
  FROM maternal_deaths
  WHERE regexp_matches(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})[.]parquet$') AND regexp_matches(causabas, '^O[0-9]{2}')
), death_agg AS (
  SELECT lpad(CASE WHEN length(s) = 7 THEN substr(s, 1, 6) ELSE right(s, 6) END, 6, '0') AS municipio, ano,
         count(*) AS sim_obitos_maternos, count(*) FILTER (WHERE causabas LIKE 'O1%') AS sim_hipertensivos,
         count(*) FILTER (WHERE causabas LIKE 'O7%' OR causabas LIKE 'O44%' OR causabas LIKE 'O45%' OR causabas LIKE 'O46%')
           AS sim_hemorragicos
  FROM deaths WHERE s IS NOT NULL GROUP BY ALL
), fac AS (
  SELECT ltrim(nullif(trim(CASE WHEN json_valid(dado_raw) THEN json_extract_string(dado_raw, '$.CODUFMUN') END), ''), '0') AS s,
         CAST(regexp_extract(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 3) AS SMALLINT) AS ano,
         cnes, CASE WHEN json_valid(dado_raw) THEN json_extract_string(dado_raw, '$.TP_UNID') END AS unit
  FROM facilities
  WHERE regexp_matches(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$')
), fac_agg AS (
  SELECT lpad(CASE WHEN length(s) = 7 THEN substr(s, 1, 6) ELSE right(s, 6) END, 6, '0') AS municipio, ano,
         count(DISTINCT cnes) AS cnes_hospitais
  FROM fac WHERE s IS NOT NULL AND unit IN ('05', '07', '15', '61') AND ano BETWEEN 2014 AND 2016 GROUP BY ALL
), joined AS (
  SELECT p.municipio, p.ano,
         coalesce(n.sinan_sifilis_gest, 0) AS sinan_sifilis_gest, coalesce(n.sinan_sifilis_cong, 0) AS sinan_sifilis_cong,
         coalesce(n.sinan_toxo_gest, 0) AS sinan_toxo_gest, coalesce(n.sinan_dengue, 0) AS sinan_dengue,
         coalesce(n.sinan_zika, 0) AS sinan_zika, coalesce(n.sinan_hepatite, 0) AS sinan_hepatite,
         coalesce(n.sinan_chik, 0) AS sinan_chik, coalesce(d.sim_obitos_maternos, 0) AS sim_obitos_maternos,
         coalesce(d.sim_hipertensivos, 0) AS sim_hipertensivos, coalesce(d.sim_hemorragicos, 0) AS sim_hemorragicos,
         p.sia_consultas_prenatal, p.sia_vdrl, p.sia_anti_hiv, p.sia_ultrassom, p.sia_glicemia, p.sia_toxo_exame,
         coalesce(f.cnes_hospitais, 0) AS cnes_hospitais
  FROM proc_agg p
  LEFT JOIN notif_agg n USING (municipio, ano)
  LEFT JOIN death_agg d USING (municipio, ano)
  LEFT JOIN fac_agg f USING (municipio, ano)
), rated AS (
  SELECT *,
         round_even(1000.0 * sinan_sifilis_gest / nullif(sia_consultas_prenatal, 0), 4) AS taxa_sifilis_gest,
         round_even(1000.0 * sinan_sifilis_cong / nullif(sia_consultas_prenatal, 0), 4) AS taxa_sifilis_cong,
         round_even(1000.0 * sinan_toxo_gest / nullif(sia_consultas_prenatal, 0), 4) AS taxa_toxo_gest,
         round_even(1000.0 * sim_obitos_maternos / nullif(sia_consultas_prenatal, 0), 4) AS taxa_mortalidade_materna
  FROM joined
)
SELECT municipio, ano, sinan_sifilis_gest, sinan_sifilis_cong, sinan_toxo_gest, sinan_dengue, sinan_zika, sinan_hepatite,
       sinan_chik, sim_obitos_maternos, sim_hipertensivos, sim_hemorragicos, sia_consultas_prenatal, sia_vdrl, sia_anti_hiv,
       sia_ultrassom, sia_glicemia, sia_toxo_exame, cnes_hospitais, taxa_sifilis_gest, taxa_sifilis_cong, taxa_toxo_gest,
       taxa_mortalidade_materna, ln(1 + coalesce(taxa_sifilis_gest, 0)) AS log_taxa_sifilis_gest,
       CAST(sia_vdrl > 0 AS INTEGER) AS flag_vdrl, CAST(sia_anti_hiv > 0 AS INTEGER) AS flag_anti_hiv,
       CAST(sia_ultrassom > 0 AS INTEGER) AS flag_ultrassom, 1 AS tem_dado_sia
FROM rated
