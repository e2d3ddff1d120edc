-- Groups of rows equal in every column but row_id, counted per source file and system.
WITH p AS (SELECT *, count(*) AS size FROM (SELECT * EXCLUDE (row_id) FROM procedures) GROUP BY ALL HAVING count(*) >= 2),
     n AS (SELECT *, count(*) AS size FROM (SELECT * EXCLUDE (row_id) FROM notifications) GROUP BY ALL HAVING count(*) >= 2),
     d AS (SELECT *, count(*) AS size FROM (SELECT * EXCLUDE (row_id) FROM maternal_deaths) GROUP BY ALL HAVING count(*) >= 2),
     f AS (SELECT *, count(*) AS size FROM (SELECT * EXCLUDE (row_id) FROM facilities) GROUP BY ALL HAVING count(*) >= 2),
     v AS (SELECT *, count(*) AS size FROM (SELECT * EXCLUDE (row_id) FROM nutrition_visits) GROUP BY ALL HAVING count(*) >= 2)
SELECT 'procedures' AS system, source_file, count(*) AS groups, CAST(sum(size - 1) AS BIGINT) AS extra_rows FROM p GROUP BY source_file
UNION ALL SELECT 'notifications', source_file, count(*), CAST(sum(size - 1) AS BIGINT) FROM n GROUP BY source_file
UNION ALL SELECT 'maternal_deaths', source_file, count(*), CAST(sum(size - 1) AS BIGINT) FROM d GROUP BY source_file
UNION ALL SELECT 'facilities', source_file, count(*), CAST(sum(size - 1) AS BIGINT) FROM f GROUP BY source_file
UNION ALL SELECT 'nutrition_visits', source_file, count(*), CAST(sum(size - 1) AS BIGINT) FROM v GROUP BY source_file
