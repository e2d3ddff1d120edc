-- Computed BMI, BMI gain and nutritional class of every valid request (its deciding delivery).
WITH t AS ({{triage_score_requests}}),
bodies AS (
  SELECT t.correlation_id, r.body FROM t JOIN score_requests r ON r.message_id = t.message_id WHERE t.status = 'valid'
), nums AS (
  SELECT correlation_id,
         TRY_CAST(trim(json_extract_string(body, '$.nu_peso')) AS DOUBLE) AS peso,
         TRY_CAST(trim(json_extract_string(body, '$.nu_altura')) AS DOUBLE) AS altura,
         TRY_CAST(trim(json_extract_string(body, '$.nu_imc_pre_gestacional')) AS DOUBLE) AS pre
  FROM bodies
), imc AS (
  SELECT correlation_id, peso / (altura * altura) AS imc, pre FROM nums
)
SELECT correlation_id, round_even(imc, 2) AS nu_imc_calculado, round_even(imc - pre, 2) AS ganho_imc,
       CASE WHEN imc < 18.5 THEN 'baixo_peso' WHEN imc < 25 THEN 'adequado' WHEN imc < 30 THEN 'sobrepeso'
            WHEN imc IS NOT NULL THEN 'obesidade' END AS estado_nutricional
FROM imc
