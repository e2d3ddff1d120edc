-- Per-year visits, exact medians, municipalities and consultations of matched municipality-years.
WITH f AS (
{{build_visit_features}}
), pairs AS (
  SELECT DISTINCT ano, municipio, sia_consultas_prenatal FROM f WHERE tem_dado_sia = 1
), consults AS (
  SELECT ano, CAST(sum(sia_consultas_prenatal) AS BIGINT) AS consultas_total FROM pairs GROUP BY ano
)
SELECT f.ano, count(*) AS visits, quantile_cont(nu_imc, 0.5) AS median_imc, quantile_cont(ganho_imc, 0.5) AS median_ganho_imc,
       count(DISTINCT municipio) AS municipalities, coalesce(any_value(c.consultas_total), 0) AS consultas_total
FROM f LEFT JOIN consults c ON c.ano = f.ano GROUP BY f.ano
