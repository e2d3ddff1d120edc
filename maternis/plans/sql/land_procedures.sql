-- Female prenatal procedure lines as landed: attributes from the file name, text trimmed.
SELECT row_id,
       regexp_extract(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 1) AS file_state,
       CAST(regexp_extract(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 2) AS SMALLINT) AS ano,
       CAST(regexp_extract(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$', 3) AS SMALLINT) AS file_month,
       nullif(trim(pa_cmp), '') AS pa_cmp, nullif(trim(pa_munpcn), '') AS pa_munpcn,
       nullif(trim(pa_proc_id), '') AS pa_proc_id, nullif(trim(pa_sexo), '') AS pa_sexo, pa_idade,
       nullif(trim(pa_racacor), '') AS pa_racacor, pa_qtdpro, pa_qtdapr
FROM procedures
WHERE regexp_matches(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$')
  AND pa_sexo IN ('F', '3')
  AND pa_proc_id IN ('0301010072', '0211010050', '0202010473', '0202010597', '0202050025', '0214010015',
                     '0202050017', '0301060029', '0209010061', '0209010070', '0202010201', '0202030300')
