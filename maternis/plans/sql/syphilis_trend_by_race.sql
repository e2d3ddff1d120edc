-- Gestational syphilis cases per year and race code, labelled.
SELECT CAST(regexp_extract(source_file, '^SINAN_([A-Z]{4})_([0-9]{4})\.parquet$', 2) AS SMALLINT) AS ano, cs_raca,
       CASE cs_raca WHEN 1 THEN 'Branca' WHEN 2 THEN 'Preta' WHEN 4 THEN 'Parda' WHEN 5 THEN 'Indígena'
            ELSE 'Outras/Ignorado' END AS raca,
       count(*) AS casos
FROM notifications
WHERE regexp_matches(source_file, '^SINAN_([A-Z]{4})_([0-9]{4})\.parquet$') AND agravo = 'SIFG'
GROUP BY ALL
