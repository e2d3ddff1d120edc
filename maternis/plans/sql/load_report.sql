-- Rows and distinct source files per landed table, with totals.
WITH per_system AS (
  SELECT 'procedures' AS system, count(*) AS rows, count(DISTINCT source_file) AS files FROM procedures
  UNION ALL SELECT 'notifications', count(*), count(DISTINCT source_file) FROM notifications
  UNION ALL SELECT 'maternal_deaths', count(*), count(DISTINCT source_file) FROM maternal_deaths
  UNION ALL SELECT 'facilities', count(*), count(DISTINCT source_file) FROM facilities
  UNION ALL SELECT 'nutrition_visits', count(*), count(DISTINCT source_file) FROM nutrition_visits
  UNION ALL SELECT 'nutrition_csv', count(*), count(DISTINCT source_file) FROM nutrition_csv
)
SELECT system, rows, files FROM per_system
UNION ALL SELECT 'TOTAL', CAST(sum(rows) AS BIGINT), CAST(sum(files) AS BIGINT) FROM per_system
