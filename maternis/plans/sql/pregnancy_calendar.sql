-- Due date, days to birth, gestational week and trimester of active pregnancies on 2025-06-30.
WITH due AS (
  SELECT pregnancy_id, user_id, coalesce(estimated_due_date, CAST(dum_start_date + INTERVAL 280 DAY AS DATE)) AS due_date
  FROM pregnancies WHERE status = 'ACTIVE'
), timed AS (
  SELECT *, CASE WHEN due_date IS NOT NULL THEN greatest(CAST(due_date - DATE '2025-06-30' AS INTEGER), 0) END AS days_to_birth
  FROM due
), weeks AS (
  SELECT *, CASE WHEN days_to_birth IS NOT NULL THEN
              CAST(least(greatest(floor((280 - days_to_birth) / 7), 1), 40) AS INTEGER) END AS current_week FROM timed
)
SELECT pregnancy_id, user_id, due_date, days_to_birth, current_week,
       CASE WHEN current_week <= 13 THEN 1 WHEN current_week <= 27 THEN 2 WHEN current_week IS NOT NULL THEN 3 END AS trimester
FROM weeks
