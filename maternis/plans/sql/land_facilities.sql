-- Facility snapshots as landed: group, state, year and month from the file name; codes from the raw JSON row.
SELECT row_id,
       regexp_extract(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 1) AS file_group,
       regexp_extract(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 2) AS file_state,
       CAST(regexp_extract(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 3) AS SMALLINT) AS ano,
       CAST(regexp_extract(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 4) AS SMALLINT) AS file_month,
       cnes,
       CASE WHEN json_valid(dado_raw) THEN json_extract_string(dado_raw, '$.CODUFMUN') END AS raw_municipality,
       CASE WHEN json_valid(dado_raw) THEN json_extract_string(dado_raw, '$.TP_UNID') END AS raw_unit_type,
       qt_leito_obs
FROM facilities
WHERE regexp_matches(source_file, '^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$')
