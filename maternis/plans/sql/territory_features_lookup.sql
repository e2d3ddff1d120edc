-- Municipality features of each valid request: its code's latest published year, or the scoring defaults.
WITH t AS ({{triage_score_requests}}), feats AS ({{publish_territory_features}}),
codes AS (
  SELECT t.correlation_id, substr(trim(json_extract_string(r.body, '$.cod_municipio')), 1, 6) AS code
  FROM t JOIN score_requests r ON r.message_id = t.message_id WHERE t.status = 'valid'
), latest AS (
  SELECT cod_municipio, arg_max_null(log_taxa_sifilis_gest, ano) AS log_taxa_sifilis_gest,
         arg_max_null(cnes_hospitais, ano) AS cnes_hospitais, arg_max_null(cobertura_prenatal_log, ano) AS cobertura_prenatal_log,
         arg_max_null(tem_dado_sia, ano) AS tem_dado_sia
  FROM feats GROUP BY cod_municipio
)
SELECT c.correlation_id, c.code, l.cod_municipio IS NOT NULL AS found,
       CASE WHEN l.cod_municipio IS NOT NULL THEN coalesce(l.log_taxa_sifilis_gest, 0.0) ELSE 0.0 END AS log_taxa_sifilis_gest,
       CASE WHEN l.cod_municipio IS NOT NULL AND l.cnes_hospitais IS NOT NULL AND l.cnes_hospitais <> 0 THEN l.cnes_hospitais
            ELSE 2.0 END AS cnes_hospitais,
       CASE WHEN l.cod_municipio IS NOT NULL THEN coalesce(l.cobertura_prenatal_log, 0.0) ELSE 0.0 END AS cobertura_prenatal_log,
       CASE WHEN l.cod_municipio IS NOT NULL THEN coalesce(l.tem_dado_sia, false) ELSE false END AS tem_dado_sia
FROM codes c LEFT JOIN latest l ON l.cod_municipio = c.code
