-- Quartiles, 1.5 IQR whiskers and outlier counts of BMI and weight per year.
WITH f AS (
{{build_visit_features}}
), long AS (
  SELECT 'nu_imc' AS feature, ano, nu_imc AS v FROM f WHERE nu_imc IS NOT NULL
  UNION ALL SELECT 'nu_peso' AS feature, ano, nu_peso AS v FROM f WHERE nu_peso IS NOT NULL
), q AS (
  SELECT feature, ano, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY feature, ano
), fenced AS (
  SELECT l.feature, l.ano, l.v, q.q1, q.median, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
  FROM long l JOIN q ON q.feature = l.feature AND q.ano = l.ano
)
SELECT feature, ano, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(v) FILTER (WHERE v >= lo) AS low_whisker, max(v) FILTER (WHERE v <= hi) AS high_whisker,
       count(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM fenced GROUP BY feature, ano
