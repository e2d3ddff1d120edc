-- Pregnancies of each person card, with the weight gained between the first and the last visit.
WITH visits AS (
  SELECT DISTINCT trim(nu_cns) AS nu_cns, strptime(trim(nu_competencia_aaaamm) || '01', '%Y%m%d')::DATE AS month,
         nu_semana_gestacional::INT AS week, nu_peso::DOUBLE AS weight
  FROM nutrition_visits
  WHERE regexp_matches(source_file, '^sisvan_gestante_[0-9]{4}[.]parquet$') AND trim(nu_cns) <> ''
    AND regexp_matches(trim(nu_competencia_aaaamm), '^(19[0-9][0-9]|20[0-9][0-9]|2100)(0[1-9]|1[0-2])$')
    AND nu_semana_gestacional BETWEEN 1 AND 42 AND nu_peso BETWEEN 30 AND 200
), started AS (SELECT *, month - 7 * week AS start FROM visits
), steps AS (
  SELECT *, CASE WHEN start - lag(start) OVER (PARTITION BY nu_cns ORDER BY start) >= 280 THEN 1 ELSE 0 END AS another FROM started
), numbered AS (
  SELECT *, sum(another) OVER (PARTITION BY nu_cns ORDER BY start) AS pregnancy FROM steps
), courses AS (
  SELECT nu_cns, min(start) AS started_on, count(*) AS visits, min(row(month, week, weight)) AS f, max(row(month, week, weight)) AS l
  FROM numbered GROUP BY nu_cns, pregnancy)
SELECT nu_cns, started_on, visits, f[2] AS first_week, l[2] AS last_week,
       CASE WHEN visits > 1 THEN l[3] - f[3] END AS weight_gain,
       CASE WHEN l[2] > f[2] THEN (l[3] - f[3]) / (l[2] - f[2]) END AS gain_per_week
FROM courses
