-- Rows per landed file of every system, whether its name parses, and a grand total.
WITH per_file AS (
  SELECT 'procedures' AS system, source_file, count(*) AS rows,
         regexp_matches(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$') AS parsed
  FROM procedures GROUP BY source_file
  UNION ALL SELECT 'notifications', source_file, count(*), regexp_matches(source_file, '^SINAN_([A-Z]{4})_([0-9]{4})[.]parquet$')
  FROM notifications GROUP BY source_file
  UNION ALL SELECT 'maternal_deaths', source_file, count(*),
         regexp_matches(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})[.]parquet$') FROM maternal_deaths GROUP BY source_file
  UNION ALL SELECT 'facilities', source_file, count(*),
         regexp_matches(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$') FROM facilities GROUP BY source_file
  UNION ALL SELECT 'nutrition_visits', source_file, count(*), regexp_matches(source_file, '^sisvan_gestante_([0-9]{4})[.]parquet$')
  FROM nutrition_visits GROUP BY source_file
  UNION ALL SELECT 'nutrition_csv', source_file, count(*), regexp_matches(source_file, '^sisvan_estado_nutricional_([0-9]{4})[.]csv$')
  FROM nutrition_csv GROUP BY source_file
)
SELECT system, source_file, rows, parsed FROM per_file
UNION ALL SELECT 'TOTAL', NULL, CAST(sum(rows) AS BIGINT), NULL FROM per_file
