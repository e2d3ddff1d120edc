-- Pregnancy notifications per disease and year (landing filters applied).
SELECT agravo, CAST(regexp_extract(source_file, '^SINAN_([A-Z]{4})_([0-9]{4})\.parquet$', 2) AS SMALLINT) AS ano,
       count(*) AS notificacoes
FROM notifications
WHERE regexp_matches(source_file, '^SINAN_([A-Z]{4})_([0-9]{4})\.parquet$')
  AND (regexp_extract(source_file, '^SINAN_([A-Z]{4})_', 1) NOT IN ('DENG', 'ZIKA', 'CHIK', 'HEPA')
       OR cs_gestant IN (1, 2, 3, 4))
GROUP BY ALL
