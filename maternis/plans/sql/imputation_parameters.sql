-- Fill values for missing visit features: exact medians, smallest-on-ties modes, zeros.
WITH f AS (
{{build_visit_features}}
)
SELECT 'nu_peso' AS feature, 'median' AS method, CAST(quantile_cont(nu_peso, 0.5) AS DOUBLE) AS value, count(*) - count(nu_peso) AS missing FROM f
UNION ALL SELECT 'nu_altura' AS feature, 'median' AS method, CAST(quantile_cont(nu_altura, 0.5) AS DOUBLE) AS value, count(*) - count(nu_altura) AS missing FROM f
UNION ALL SELECT 'nu_imc' AS feature, 'median' AS method, CAST(quantile_cont(nu_imc, 0.5) AS DOUBLE) AS value, count(*) - count(nu_imc) AS missing FROM f
UNION ALL SELECT 'nu_imc_pre_gestacional' AS feature, 'median' AS method, CAST(quantile_cont(nu_imc_pre_gestacional, 0.5) AS DOUBLE) AS value, count(*) - count(nu_imc_pre_gestacional) AS missing FROM f
UNION ALL SELECT 'ganho_imc' AS feature, 'median' AS method, CAST(quantile_cont(ganho_imc, 0.5) AS DOUBLE) AS value, count(*) - count(ganho_imc) AS missing FROM f
UNION ALL SELECT 'taxa_sifilis_gest' AS feature, 'median' AS method, CAST(quantile_cont(taxa_sifilis_gest, 0.5) AS DOUBLE) AS value, count(*) - count(taxa_sifilis_gest) AS missing FROM f
UNION ALL SELECT 'taxa_toxo_gest' AS feature, 'median' AS method, CAST(quantile_cont(taxa_toxo_gest, 0.5) AS DOUBLE) AS value, count(*) - count(taxa_toxo_gest) AS missing FROM f
UNION ALL SELECT 'taxa_mortalidade_materna' AS feature, 'median' AS method, CAST(quantile_cont(taxa_mortalidade_materna, 0.5) AS DOUBLE) AS value, count(*) - count(taxa_mortalidade_materna) AS missing FROM f
UNION ALL SELECT 'log_taxa_sifilis_gest' AS feature, 'median' AS method, CAST(quantile_cont(log_taxa_sifilis_gest, 0.5) AS DOUBLE) AS value, count(*) - count(log_taxa_sifilis_gest) AS missing FROM f
UNION ALL SELECT 'cnes_hospitais' AS feature, 'median' AS method, CAST(quantile_cont(cnes_hospitais, 0.5) AS DOUBLE) AS value, count(*) - count(cnes_hospitais) AS missing FROM f
UNION ALL SELECT 'escolaridade', 'mode', (SELECT CAST(escolaridade AS DOUBLE) FROM f WHERE escolaridade IS NOT NULL GROUP BY escolaridade ORDER BY count(*) DESC, escolaridade LIMIT 1), count(*) - count(escolaridade) FROM f
UNION ALL SELECT 'raca_cor', 'mode', (SELECT CAST(raca_cor AS DOUBLE) FROM f WHERE raca_cor IS NOT NULL GROUP BY raca_cor ORDER BY count(*) DESC, raca_cor LIMIT 1), count(*) - count(raca_cor) FROM f
UNION ALL SELECT 'estado_nutricional_cod', 'mode', (SELECT CAST(estado_nutricional_cod AS DOUBLE) FROM f WHERE estado_nutricional_cod IS NOT NULL GROUP BY estado_nutricional_cod ORDER BY count(*) DESC, estado_nutricional_cod LIMIT 1), count(*) - count(estado_nutricional_cod) FROM f
UNION ALL SELECT 'flag_vdrl', 'zero', 0.0, count(*) - count(flag_vdrl) FROM f
UNION ALL SELECT 'flag_anti_hiv', 'zero', 0.0, count(*) - count(flag_anti_hiv) FROM f
UNION ALL SELECT 'flag_ultrassom', 'zero', 0.0, count(*) - count(flag_ultrassom) FROM f
UNION ALL SELECT 'tem_dado_sia', 'zero', 0.0, count(*) - count(tem_dado_sia) FROM f
UNION ALL SELECT 'sinan_sifilis_gest', 'zero', 0.0, count(*) - count(sinan_sifilis_gest) FROM f
UNION ALL SELECT 'sinan_toxo_gest', 'zero', 0.0, count(*) - count(sinan_toxo_gest) FROM f
UNION ALL SELECT 'sinan_dengue', 'zero', 0.0, count(*) - count(sinan_dengue) FROM f
UNION ALL SELECT 'sinan_zika', 'zero', 0.0, count(*) - count(sinan_zika) FROM f
UNION ALL SELECT 'sim_obitos_maternos', 'zero', 0.0, count(*) - count(sim_obitos_maternos) FROM f
UNION ALL SELECT 'sia_consultas_prenatal', 'zero', 0.0, count(*) - count(sia_consultas_prenatal) FROM f
