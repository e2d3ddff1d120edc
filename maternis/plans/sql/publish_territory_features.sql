-- Features published for scoring, one row per territory row.
WITH territory AS (
{{build_territory_risk}}
)
SELECT municipio AS cod_municipio, ano, log_taxa_sifilis_gest, CAST(cnes_hospitais AS DOUBLE) AS cnes_hospitais,
       ln(1 + sia_consultas_prenatal) AS cobertura_prenatal_log, true AS tem_dado_sia
FROM territory
