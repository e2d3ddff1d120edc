-- Share of cleaned visits per year that have a territory row.
WITH features AS (
{{build_visit_features}}
)
SELECT ano, count(*) AS visits, count(*) FILTER (WHERE tem_dado_sia = 1) AS matched,
       count(*) FILTER (WHERE tem_dado_sia = 1) / count(*) AS share
FROM features GROUP BY ano
