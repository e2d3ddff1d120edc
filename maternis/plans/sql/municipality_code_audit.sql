-- Each distinct raw municipality code with its normalised and legacy forms.
WITH raw AS (
  SELECT pa_munpcn AS raw_code FROM procedures
  UNION ALL SELECT id_municip FROM notifications UNION ALL SELECT id_mn_resi FROM notifications
  UNION ALL SELECT codmunres FROM maternal_deaths UNION ALL SELECT codmunocor FROM maternal_deaths
  UNION ALL SELECT co_municipio_ibge FROM nutrition_visits UNION ALL SELECT co_municipio_ibge FROM nutrition_csv
), counted AS (
  SELECT raw_code, count(*) AS occurrences, ltrim(nullif(trim(raw_code), ''), '0') AS s
  FROM raw WHERE raw_code IS NOT NULL GROUP BY raw_code
), coded AS (
  SELECT raw_code, occurrences,
         lpad(CASE WHEN length(s) = 7 THEN substr(s, 1, 6) ELSE right(s, 6) END, 6, '0') AS municipio,
         lpad(right(s, 6), 6, '0') AS last6
  FROM counted
)
SELECT raw_code, municipio, last6, municipio IS DISTINCT FROM last6 AS differs, occurrences FROM coded
