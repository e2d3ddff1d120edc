-- Twenty (state, year, cause) groups with the most obstetric deaths.
SELECT regexp_extract(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})\.parquet$', 1) AS estado,
       CAST(regexp_extract(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})\.parquet$', 2) AS SMALLINT) AS ano,
       causabas, count(*) AS obitos
FROM maternal_deaths
WHERE regexp_matches(source_file, '^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})\.parquet$')
  AND regexp_matches(causabas, '^O[0-9]{2}')
GROUP BY ALL
ORDER BY obitos DESC, estado, ano, causabas
LIMIT 20
