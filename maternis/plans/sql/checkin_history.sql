-- Check-ins of each known pregnancy numbered from the newest.
SELECT c.pregnancy_id,
       CAST(row_number() OVER (PARTITION BY c.pregnancy_id ORDER BY c.response_date DESC, c.checkin_id DESC) AS INTEGER) AS seq,
       c.checkin_id, p.user_id, c.response_date, c.current_weight, c.cluster_id, c.risk_level,
       c.cluster_id IS NOT NULL AS classified
FROM checkins c JOIN pregnancies p ON p.pregnancy_id = c.pregnancy_id
