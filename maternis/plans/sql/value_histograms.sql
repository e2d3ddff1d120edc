-- Fifty equal-width bins between minimum and maximum for the body measures of cleaned visits.
WITH f AS (
{{build_visit_features}}
), long AS (
  SELECT 'nu_peso' AS feature, nu_peso AS v FROM f WHERE nu_peso IS NOT NULL
  UNION ALL SELECT 'nu_altura' AS feature, nu_altura AS v FROM f WHERE nu_altura IS NOT NULL
  UNION ALL SELECT 'nu_imc' AS feature, nu_imc AS v FROM f WHERE nu_imc IS NOT NULL
  UNION ALL SELECT 'nu_imc_pre_gestacional' AS feature, nu_imc_pre_gestacional AS v FROM f WHERE nu_imc_pre_gestacional IS NOT NULL
  UNION ALL SELECT 'ganho_imc' AS feature, ganho_imc AS v FROM f WHERE ganho_imc IS NOT NULL
), r AS (
  SELECT feature, min(v) AS lo, max(v) AS hi, count(*) AS n FROM long GROUP BY feature
), binned AS (
  SELECT l.feature, CAST(least(floor((l.v - r.lo) / ((r.hi - r.lo) / 50)) + 1, 50) AS INTEGER) AS bin
  FROM long l JOIN r ON r.feature = l.feature WHERE r.hi > r.lo
), counts AS (
  SELECT feature, bin, count(*) AS c FROM binned GROUP BY ALL
), grid AS (
  SELECT r.feature, CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / 50) AS lower,
         r.lo + b.bin * ((r.hi - r.lo) / 50) AS upper
  FROM r, range(1, 51) b(bin) WHERE r.hi > r.lo
)
SELECT g.feature, g.bin, g.lower, g.upper, coalesce(c.c, 0) AS count
FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.bin = g.bin
UNION ALL
SELECT feature, 1, lo, lo, n FROM r WHERE hi = lo
