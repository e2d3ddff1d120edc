-- Count, mean, sample deviation, minimum, exact quartiles and maximum of each numeric visit feature.
WITH f AS (
{{build_visit_features}}
)
SELECT feature, n, CAST(mean AS DOUBLE) AS mean, CAST(std AS DOUBLE) AS std, CAST(min AS DOUBLE) AS min,
       CAST(q25 AS DOUBLE) AS q25, CAST(q50 AS DOUBLE) AS q50, CAST(q75 AS DOUBLE) AS q75, CAST(max AS DOUBLE) AS max
FROM (SELECT 'nu_peso' AS feature, count(nu_peso) AS n, avg(nu_peso) AS mean, stddev_samp(nu_peso) AS std, min(nu_peso) AS min, quantile_cont(nu_peso, 0.25) AS q25, quantile_cont(nu_peso, 0.5) AS q50, quantile_cont(nu_peso, 0.75) AS q75, max(nu_peso) AS max FROM f
UNION ALL SELECT 'nu_altura' AS feature, count(nu_altura) AS n, avg(nu_altura) AS mean, stddev_samp(nu_altura) AS std, min(nu_altura) AS min, quantile_cont(nu_altura, 0.25) AS q25, quantile_cont(nu_altura, 0.5) AS q50, quantile_cont(nu_altura, 0.75) AS q75, max(nu_altura) AS max FROM f
UNION ALL SELECT 'nu_imc' AS feature, count(nu_imc) AS n, avg(nu_imc) AS mean, stddev_samp(nu_imc) AS std, min(nu_imc) AS min, quantile_cont(nu_imc, 0.25) AS q25, quantile_cont(nu_imc, 0.5) AS q50, quantile_cont(nu_imc, 0.75) AS q75, max(nu_imc) AS max FROM f
UNION ALL SELECT 'nu_imc_pre_gestacional' AS feature, count(nu_imc_pre_gestacional) AS n, avg(nu_imc_pre_gestacional) AS mean, stddev_samp(nu_imc_pre_gestacional) AS std, min(nu_imc_pre_gestacional) AS min, quantile_cont(nu_imc_pre_gestacional, 0.25) AS q25, quantile_cont(nu_imc_pre_gestacional, 0.5) AS q50, quantile_cont(nu_imc_pre_gestacional, 0.75) AS q75, max(nu_imc_pre_gestacional) AS max FROM f
UNION ALL SELECT 'ganho_imc' AS feature, count(ganho_imc) AS n, avg(ganho_imc) AS mean, stddev_samp(ganho_imc) AS std, min(ganho_imc) AS min, quantile_cont(ganho_imc, 0.25) AS q25, quantile_cont(ganho_imc, 0.5) AS q50, quantile_cont(ganho_imc, 0.75) AS q75, max(ganho_imc) AS max FROM f
UNION ALL SELECT 'estado_nutricional_cod' AS feature, count(estado_nutricional_cod) AS n, avg(estado_nutricional_cod) AS mean, stddev_samp(estado_nutricional_cod) AS std, min(estado_nutricional_cod) AS min, quantile_cont(estado_nutricional_cod, 0.25) AS q25, quantile_cont(estado_nutricional_cod, 0.5) AS q50, quantile_cont(estado_nutricional_cod, 0.75) AS q75, max(estado_nutricional_cod) AS max FROM f
UNION ALL SELECT 'raca_cor' AS feature, count(raca_cor) AS n, avg(raca_cor) AS mean, stddev_samp(raca_cor) AS std, min(raca_cor) AS min, quantile_cont(raca_cor, 0.25) AS q25, quantile_cont(raca_cor, 0.5) AS q50, quantile_cont(raca_cor, 0.75) AS q75, max(raca_cor) AS max FROM f
UNION ALL SELECT 'escolaridade' AS feature, count(escolaridade) AS n, avg(escolaridade) AS mean, stddev_samp(escolaridade) AS std, min(escolaridade) AS min, quantile_cont(escolaridade, 0.25) AS q25, quantile_cont(escolaridade, 0.5) AS q50, quantile_cont(escolaridade, 0.75) AS q75, max(escolaridade) AS max FROM f
UNION ALL SELECT 'sinan_sifilis_gest' AS feature, count(sinan_sifilis_gest) AS n, avg(sinan_sifilis_gest) AS mean, stddev_samp(sinan_sifilis_gest) AS std, min(sinan_sifilis_gest) AS min, quantile_cont(sinan_sifilis_gest, 0.25) AS q25, quantile_cont(sinan_sifilis_gest, 0.5) AS q50, quantile_cont(sinan_sifilis_gest, 0.75) AS q75, max(sinan_sifilis_gest) AS max FROM f
UNION ALL SELECT 'sinan_toxo_gest' AS feature, count(sinan_toxo_gest) AS n, avg(sinan_toxo_gest) AS mean, stddev_samp(sinan_toxo_gest) AS std, min(sinan_toxo_gest) AS min, quantile_cont(sinan_toxo_gest, 0.25) AS q25, quantile_cont(sinan_toxo_gest, 0.5) AS q50, quantile_cont(sinan_toxo_gest, 0.75) AS q75, max(sinan_toxo_gest) AS max FROM f
UNION ALL SELECT 'sinan_dengue' AS feature, count(sinan_dengue) AS n, avg(sinan_dengue) AS mean, stddev_samp(sinan_dengue) AS std, min(sinan_dengue) AS min, quantile_cont(sinan_dengue, 0.25) AS q25, quantile_cont(sinan_dengue, 0.5) AS q50, quantile_cont(sinan_dengue, 0.75) AS q75, max(sinan_dengue) AS max FROM f
UNION ALL SELECT 'sinan_zika' AS feature, count(sinan_zika) AS n, avg(sinan_zika) AS mean, stddev_samp(sinan_zika) AS std, min(sinan_zika) AS min, quantile_cont(sinan_zika, 0.25) AS q25, quantile_cont(sinan_zika, 0.5) AS q50, quantile_cont(sinan_zika, 0.75) AS q75, max(sinan_zika) AS max FROM f
UNION ALL SELECT 'sim_obitos_maternos' AS feature, count(sim_obitos_maternos) AS n, avg(sim_obitos_maternos) AS mean, stddev_samp(sim_obitos_maternos) AS std, min(sim_obitos_maternos) AS min, quantile_cont(sim_obitos_maternos, 0.25) AS q25, quantile_cont(sim_obitos_maternos, 0.5) AS q50, quantile_cont(sim_obitos_maternos, 0.75) AS q75, max(sim_obitos_maternos) AS max FROM f
UNION ALL SELECT 'sia_consultas_prenatal' AS feature, count(sia_consultas_prenatal) AS n, avg(sia_consultas_prenatal) AS mean, stddev_samp(sia_consultas_prenatal) AS std, min(sia_consultas_prenatal) AS min, quantile_cont(sia_consultas_prenatal, 0.25) AS q25, quantile_cont(sia_consultas_prenatal, 0.5) AS q50, quantile_cont(sia_consultas_prenatal, 0.75) AS q75, max(sia_consultas_prenatal) AS max FROM f
UNION ALL SELECT 'taxa_sifilis_gest' AS feature, count(taxa_sifilis_gest) AS n, avg(taxa_sifilis_gest) AS mean, stddev_samp(taxa_sifilis_gest) AS std, min(taxa_sifilis_gest) AS min, quantile_cont(taxa_sifilis_gest, 0.25) AS q25, quantile_cont(taxa_sifilis_gest, 0.5) AS q50, quantile_cont(taxa_sifilis_gest, 0.75) AS q75, max(taxa_sifilis_gest) AS max FROM f
UNION ALL SELECT 'taxa_toxo_gest' AS feature, count(taxa_toxo_gest) AS n, avg(taxa_toxo_gest) AS mean, stddev_samp(taxa_toxo_gest) AS std, min(taxa_toxo_gest) AS min, quantile_cont(taxa_toxo_gest, 0.25) AS q25, quantile_cont(taxa_toxo_gest, 0.5) AS q50, quantile_cont(taxa_toxo_gest, 0.75) AS q75, max(taxa_toxo_gest) AS max FROM f
UNION ALL SELECT 'taxa_mortalidade_materna' AS feature, count(taxa_mortalidade_materna) AS n, avg(taxa_mortalidade_materna) AS mean, stddev_samp(taxa_mortalidade_materna) AS std, min(taxa_mortalidade_materna) AS min, quantile_cont(taxa_mortalidade_materna, 0.25) AS q25, quantile_cont(taxa_mortalidade_materna, 0.5) AS q50, quantile_cont(taxa_mortalidade_materna, 0.75) AS q75, max(taxa_mortalidade_materna) AS max FROM f
UNION ALL SELECT 'log_taxa_sifilis_gest' AS feature, count(log_taxa_sifilis_gest) AS n, avg(log_taxa_sifilis_gest) AS mean, stddev_samp(log_taxa_sifilis_gest) AS std, min(log_taxa_sifilis_gest) AS min, quantile_cont(log_taxa_sifilis_gest, 0.25) AS q25, quantile_cont(log_taxa_sifilis_gest, 0.5) AS q50, quantile_cont(log_taxa_sifilis_gest, 0.75) AS q75, max(log_taxa_sifilis_gest) AS max FROM f
UNION ALL SELECT 'flag_vdrl' AS feature, count(flag_vdrl) AS n, avg(flag_vdrl) AS mean, stddev_samp(flag_vdrl) AS std, min(flag_vdrl) AS min, quantile_cont(flag_vdrl, 0.25) AS q25, quantile_cont(flag_vdrl, 0.5) AS q50, quantile_cont(flag_vdrl, 0.75) AS q75, max(flag_vdrl) AS max FROM f
UNION ALL SELECT 'flag_anti_hiv' AS feature, count(flag_anti_hiv) AS n, avg(flag_anti_hiv) AS mean, stddev_samp(flag_anti_hiv) AS std, min(flag_anti_hiv) AS min, quantile_cont(flag_anti_hiv, 0.25) AS q25, quantile_cont(flag_anti_hiv, 0.5) AS q50, quantile_cont(flag_anti_hiv, 0.75) AS q75, max(flag_anti_hiv) AS max FROM f
UNION ALL SELECT 'flag_ultrassom' AS feature, count(flag_ultrassom) AS n, avg(flag_ultrassom) AS mean, stddev_samp(flag_ultrassom) AS std, min(flag_ultrassom) AS min, quantile_cont(flag_ultrassom, 0.25) AS q25, quantile_cont(flag_ultrassom, 0.5) AS q50, quantile_cont(flag_ultrassom, 0.75) AS q75, max(flag_ultrassom) AS max FROM f
UNION ALL SELECT 'tem_dado_sia' AS feature, count(tem_dado_sia) AS n, avg(tem_dado_sia) AS mean, stddev_samp(tem_dado_sia) AS std, min(tem_dado_sia) AS min, quantile_cont(tem_dado_sia, 0.25) AS q25, quantile_cont(tem_dado_sia, 0.5) AS q50, quantile_cont(tem_dado_sia, 0.75) AS q75, max(tem_dado_sia) AS max FROM f
UNION ALL SELECT 'cnes_hospitais' AS feature, count(cnes_hospitais) AS n, avg(cnes_hospitais) AS mean, stddev_samp(cnes_hospitais) AS std, min(cnes_hospitais) AS min, quantile_cont(cnes_hospitais, 0.25) AS q25, quantile_cont(cnes_hospitais, 0.5) AS q50, quantile_cont(cnes_hospitais, 0.75) AS q75, max(cnes_hospitais) AS max FROM f)
