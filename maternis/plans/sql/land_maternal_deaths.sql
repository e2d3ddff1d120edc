-- Obstetric deaths as landed: attributes from the file name, dates typed, codes trimmed.
WITH kept AS (
  SELECT *, regexp_extract(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})[.]parquet$', 1) AS file_state,
         CAST(regexp_extract(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})[.]parquet$', 2) AS SMALLINT) AS file_year,
         TRY_CAST(substr(dtobito, 1, 4) || '-' || substr(dtobito, 5, 2) || '-' || substr(dtobito, 7, 2) AS DATE) AS d1,
         TRY_CAST(substr(dtobito, 5, 4) || '-' || substr(dtobito, 3, 2) || '-' || substr(dtobito, 1, 2) AS DATE) AS d2
  FROM maternal_deaths
  WHERE regexp_matches(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})[.]parquet$')
    AND regexp_matches(causabas, '^O[0-9]{2}')
)
SELECT row_id, file_state, file_year AS ano, causabas,
       CASE WHEN regexp_matches(coalesce(dtobito, ''), '^[0-9]{8}$') THEN
         coalesce(CASE WHEN year(d1) BETWEEN 1900 AND 2100 THEN d1 END,
                  CASE WHEN year(d2) BETWEEN 1900 AND 2100 THEN d2 END) END AS died_on,
       nullif(trim(codmunres), '') AS codmunres, nullif(trim(codmunocor), '') AS codmunocor, racacor
FROM kept
