-- Change against the previous check-in of the same pregnancy.
WITH ordered AS (
  SELECT checkin_id, pregnancy_id, current_weight, cluster_id, response_date,
         lag(checkin_id) OVER w AS prev_checkin_id, lag(current_weight) OVER w AS prev_weight,
         lag(cluster_id) OVER w AS prev_cluster_id, lag(response_date) OVER w AS prev_date
  FROM checkins
  WINDOW w AS (PARTITION BY pregnancy_id ORDER BY response_date, checkin_id)
)
SELECT checkin_id, pregnancy_id, prev_checkin_id,
       CAST(current_weight - prev_weight AS DECIMAL(6, 2)) AS weight_change,
       (epoch_us(response_date) - epoch_us(prev_date)) / 1e6 / 86400.0 AS days_between,
       prev_cluster_id,
       CASE WHEN cluster_id IS NOT NULL AND prev_cluster_id IS NOT NULL THEN cluster_id <> prev_cluster_id END
         AS cluster_changed
FROM ordered
