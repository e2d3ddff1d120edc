-- Check-ins without a pregnancy and pregnancies without an accepted registration.
WITH accepted AS (
  SELECT DISTINCT user_id FROM ({{register_users}}) WHERE accepted
)
SELECT 'checkin_without_pregnancy' AS kind, c.checkin_id AS record_id, c.pregnancy_id AS parent_id
FROM checkins c WHERE NOT EXISTS (SELECT 1 FROM pregnancies p WHERE p.pregnancy_id = c.pregnancy_id)
UNION ALL
SELECT 'pregnancy_without_user', p.pregnancy_id, p.user_id
FROM pregnancies p WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.user_id = p.user_id)
