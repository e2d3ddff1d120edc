-- Lines and approved quantity per year by procedure group, subgroup and form.
WITH kept AS (
  SELECT CAST(regexp_extract(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})\.parquet$', 2) AS SMALLINT) AS ano,
         pa_proc_id, pa_qtdapr,
         regexp_matches(coalesce(pa_proc_id, ''), '^[0-9]{10}$') AS ok
  FROM procedures
  WHERE regexp_matches(source_file, '^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})\.parquet$')
    AND pa_sexo IN ('F', '3')
    AND pa_proc_id IN ('0301010072', '0211010050', '0202010473', '0202010597', '0202050025', '0214010015',
                       '0202050017', '0301060029', '0209010061', '0209010070', '0202010201', '0202030300')
)
SELECT ano, CASE WHEN ok THEN substr(pa_proc_id, 1, 2) END AS grupo, CASE WHEN ok THEN substr(pa_proc_id, 3, 2) END AS subgrupo,
       CASE WHEN ok THEN substr(pa_proc_id, 5, 2) END AS forma, count(*) AS lines,
       CAST(coalesce(sum(pa_qtdapr), 0) AS BIGINT) AS approved
FROM kept GROUP BY ALL
