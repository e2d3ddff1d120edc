-- Current classification per pregnancy id from its newest classified check-in (ties: larger checkin_id).
SELECT pregnancy_id, arg_max_null(cluster_id, (response_date, checkin_id)) AS current_cluster_id,
       arg_max_null(cluster_name, (response_date, checkin_id)) AS current_cluster_name,
       arg_max_null(risk_level, (response_date, checkin_id)) AS current_risk_level,
       arg_max_null(hex_color, (response_date, checkin_id)) AS current_hex_color,
       max(response_date) AS state_as_of
FROM checkins WHERE cluster_id IS NOT NULL GROUP BY pregnancy_id
