-- Missing-value count and share of each visit feature column that has any.
WITH f AS (
{{build_visit_features}}
), counted AS (
  SELECT 'ano' AS feature, count(*) - count(ano) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'municipio' AS feature, count(*) - count(municipio) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'nu_peso' AS feature, count(*) - count(nu_peso) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'nu_altura' AS feature, count(*) - count(nu_altura) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'nu_imc' AS feature, count(*) - count(nu_imc) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'nu_imc_pre_gestacional' AS feature, count(*) - count(nu_imc_pre_gestacional) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'ganho_imc' AS feature, count(*) - count(ganho_imc) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'estado_nutricional_cod' AS feature, count(*) - count(estado_nutricional_cod) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'raca_cor' AS feature, count(*) - count(raca_cor) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'escolaridade' AS feature, count(*) - count(escolaridade) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'sinan_sifilis_gest' AS feature, count(*) - count(sinan_sifilis_gest) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'sinan_toxo_gest' AS feature, count(*) - count(sinan_toxo_gest) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'sinan_dengue' AS feature, count(*) - count(sinan_dengue) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'sinan_zika' AS feature, count(*) - count(sinan_zika) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'sim_obitos_maternos' AS feature, count(*) - count(sim_obitos_maternos) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'sia_consultas_prenatal' AS feature, count(*) - count(sia_consultas_prenatal) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'taxa_sifilis_gest' AS feature, count(*) - count(taxa_sifilis_gest) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'taxa_toxo_gest' AS feature, count(*) - count(taxa_toxo_gest) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'taxa_mortalidade_materna' AS feature, count(*) - count(taxa_mortalidade_materna) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'log_taxa_sifilis_gest' AS feature, count(*) - count(log_taxa_sifilis_gest) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'flag_vdrl' AS feature, count(*) - count(flag_vdrl) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'flag_anti_hiv' AS feature, count(*) - count(flag_anti_hiv) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'flag_ultrassom' AS feature, count(*) - count(flag_ultrassom) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'tem_dado_sia' AS feature, count(*) - count(tem_dado_sia) AS nulls, count(*) AS total FROM f
  UNION ALL SELECT 'cnes_hospitais' AS feature, count(*) - count(cnes_hospitais) AS nulls, count(*) AS total FROM f
)
SELECT feature, nulls, 100.0 * nulls / total AS pct FROM counted WHERE nulls > 0
