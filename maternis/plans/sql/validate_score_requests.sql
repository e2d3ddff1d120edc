-- Problems of each delivered request body, in a fixed message order; valid when there are none.
WITH parsed AS (
  SELECT message_id, correlation_id, coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS is_object,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS obj
  FROM score_requests
), checked AS (
  SELECT message_id, correlation_id,
         CASE WHEN NOT coalesce(is_object, false) THEN ['malformed_json'] ELSE list_filter([
           CASE WHEN NOT coalesce(json_type(obj, '$.nu_peso') NOT IN ('NULL'), false) THEN 'missing:nu_peso' END,
           CASE WHEN NOT coalesce(json_type(obj, '$.nu_altura') NOT IN ('NULL'), false) THEN 'missing:nu_altura' END,
           CASE WHEN NOT coalesce(json_type(obj, '$.nu_imc_pre_gestacional') NOT IN ('NULL'), false) THEN 'missing:nu_imc_pre_gestacional' END,
           CASE WHEN NOT coalesce(json_type(obj, '$.raca_cor') NOT IN ('NULL'), false) THEN 'missing:raca_cor' END,
           CASE WHEN NOT coalesce(json_type(obj, '$.escolaridade') NOT IN ('NULL'), false) THEN 'missing:escolaridade' END,
           CASE WHEN NOT coalesce(json_type(obj, '$.cod_municipio') NOT IN ('NULL'), false) THEN 'missing:cod_municipio' END,
           CASE WHEN coalesce(json_type(obj, '$.nu_peso') NOT IN ('NULL'), false) AND (CASE WHEN json_type(obj, '$.nu_peso') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.nu_peso') AS DOUBLE) WHEN json_type(obj, '$.nu_peso') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.nu_peso'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.nu_peso')) AS DOUBLE) END) IS NULL THEN 'not_numeric:nu_peso' WHEN coalesce(json_type(obj, '$.nu_peso') NOT IN ('NULL'), false) AND NOT ((CASE WHEN json_type(obj, '$.nu_peso') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.nu_peso') AS DOUBLE) WHEN json_type(obj, '$.nu_peso') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.nu_peso'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.nu_peso')) AS DOUBLE) END) BETWEEN 30 AND 250) THEN 'out_of_range:nu_peso' END,
           CASE WHEN coalesce(json_type(obj, '$.nu_altura') NOT IN ('NULL'), false) AND (CASE WHEN json_type(obj, '$.nu_altura') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.nu_altura') AS DOUBLE) WHEN json_type(obj, '$.nu_altura') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.nu_altura'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.nu_altura')) AS DOUBLE) END) IS NULL THEN 'not_numeric:nu_altura' WHEN coalesce(json_type(obj, '$.nu_altura') NOT IN ('NULL'), false) AND NOT ((CASE WHEN json_type(obj, '$.nu_altura') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.nu_altura') AS DOUBLE) WHEN json_type(obj, '$.nu_altura') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.nu_altura'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.nu_altura')) AS DOUBLE) END) BETWEEN 1.3 AND 2.15) THEN 'out_of_range:nu_altura' END,
           CASE WHEN coalesce(json_type(obj, '$.nu_imc_pre_gestacional') NOT IN ('NULL'), false) AND (CASE WHEN json_type(obj, '$.nu_imc_pre_gestacional') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.nu_imc_pre_gestacional') AS DOUBLE) WHEN json_type(obj, '$.nu_imc_pre_gestacional') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.nu_imc_pre_gestacional'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.nu_imc_pre_gestacional')) AS DOUBLE) END) IS NULL THEN 'not_numeric:nu_imc_pre_gestacional' WHEN coalesce(json_type(obj, '$.nu_imc_pre_gestacional') NOT IN ('NULL'), false) AND NOT ((CASE WHEN json_type(obj, '$.nu_imc_pre_gestacional') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.nu_imc_pre_gestacional') AS DOUBLE) WHEN json_type(obj, '$.nu_imc_pre_gestacional') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.nu_imc_pre_gestacional'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.nu_imc_pre_gestacional')) AS DOUBLE) END) BETWEEN 10 AND 80) THEN 'out_of_range:nu_imc_pre_gestacional' END,
           CASE WHEN coalesce(json_type(obj, '$.raca_cor') NOT IN ('NULL'), false) AND (CASE WHEN json_type(obj, '$.raca_cor') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.raca_cor') AS DOUBLE) WHEN json_type(obj, '$.raca_cor') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.raca_cor'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.raca_cor')) AS DOUBLE) END) IS NULL THEN 'not_numeric:raca_cor' WHEN coalesce(json_type(obj, '$.raca_cor') NOT IN ('NULL'), false) AND NOT ((CASE WHEN json_type(obj, '$.raca_cor') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.raca_cor') AS DOUBLE) WHEN json_type(obj, '$.raca_cor') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.raca_cor'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.raca_cor')) AS DOUBLE) END) BETWEEN 1 AND 5) THEN 'out_of_range:raca_cor' END,
           CASE WHEN coalesce(json_type(obj, '$.escolaridade') NOT IN ('NULL'), false) AND (CASE WHEN json_type(obj, '$.escolaridade') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.escolaridade') AS DOUBLE) WHEN json_type(obj, '$.escolaridade') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.escolaridade'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.escolaridade')) AS DOUBLE) END) IS NULL THEN 'not_numeric:escolaridade' WHEN coalesce(json_type(obj, '$.escolaridade') NOT IN ('NULL'), false) AND NOT ((CASE WHEN json_type(obj, '$.escolaridade') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.escolaridade') AS DOUBLE) WHEN json_type(obj, '$.escolaridade') = 'VARCHAR' AND regexp_matches(json_extract_string(obj, '$.escolaridade'), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN TRY_CAST(trim(json_extract_string(obj, '$.escolaridade')) AS DOUBLE) END) BETWEEN 1 AND 5) THEN 'out_of_range:escolaridade' END
         ], lambda x: x IS NOT NULL) END AS errors
  FROM parsed
)
SELECT message_id, correlation_id, len(errors) = 0 AS valid, errors FROM checked
