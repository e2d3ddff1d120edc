-- Latest classified check-in of every pregnancy.
WITH ranked AS (
  SELECT pregnancy_id, cluster_id, cluster_name, risk_level, hex_color, response_date,
         row_number() OVER (PARTITION BY pregnancy_id ORDER BY response_date DESC, checkin_id DESC) AS rn
  FROM checkins WHERE cluster_id IS NOT NULL
)
SELECT p.pregnancy_id, r.cluster_id AS current_cluster_id, r.cluster_name AS current_cluster_name,
       r.risk_level AS current_risk_level, r.hex_color AS current_hex_color, r.response_date AS state_as_of
FROM pregnancies p LEFT JOIN ranked r ON r.pregnancy_id = p.pregnancy_id AND r.rn = 1
