-- Latest published year not after each visit's year, with the scoring defaults.
WITH visits AS (
  SELECT source, row_id, municipio, ano FROM ({{build_visit_features}}) WHERE municipio IS NOT NULL
), feats AS ({{publish_territory_features}}),
matched AS (
  SELECT v.*, f.ano AS f_ano, f.log_taxa_sifilis_gest, f.cnes_hospitais, f.cobertura_prenatal_log, f.tem_dado_sia
  FROM visits v LEFT JOIN feats f ON f.cod_municipio = v.municipio AND f.ano <= v.ano
  QUALIFY row_number() OVER (PARTITION BY v.source, v.row_id ORDER BY f.ano DESC NULLS LAST) = 1
)
SELECT source, row_id, municipio, ano, CAST(f_ano AS SMALLINT) AS feature_year,
       CASE WHEN f_ano IS NOT NULL THEN coalesce(log_taxa_sifilis_gest, 0.0) ELSE 0.0 END AS log_taxa_sifilis_gest,
       CASE WHEN f_ano IS NOT NULL AND cnes_hospitais IS NOT NULL AND cnes_hospitais <> 0 THEN cnes_hospitais ELSE 2.0 END
         AS cnes_hospitais,
       CASE WHEN f_ano IS NOT NULL THEN coalesce(cobertura_prenatal_log, 0.0) ELSE 0.0 END AS cobertura_prenatal_log,
       CASE WHEN f_ano IS NOT NULL THEN coalesce(tem_dado_sia, false) ELSE false END AS tem_dado_sia
FROM matched
