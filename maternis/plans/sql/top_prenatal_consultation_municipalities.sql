-- Twenty municipality-years with the most approved prenatal consultations.
WITH kept AS (
  SELECT ltrim(nullif(trim(pa_munpcn), ''), '0') AS s,
         CAST(regexp_extract(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})\.parquet$', 2) AS SMALLINT) AS ano,
         pa_qtdapr
  FROM procedures
  WHERE regexp_matches(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})\.parquet$')
    AND pa_sexo IN ('F', '3') AND pa_proc_id = '0301010072'
), coded AS (
  SELECT lpad(CASE WHEN length(s) = 7 THEN substr(s, 1, 6) ELSE right(s, 6) END, 6, '0') AS municipio, ano, pa_qtdapr
  FROM kept WHERE s IS NOT NULL
)
SELECT municipio, ano, CAST(coalesce(sum(pa_qtdapr), 0) AS BIGINT) AS consultas_aprovadas
FROM coded GROUP BY ALL
ORDER BY consultas_aprovadas DESC, municipio, ano
LIMIT 20
