-- Classified check-ins per cluster in hourly tumbling windows of response time (UTC).
SELECT time_bucket(INTERVAL 1 HOUR, response_date AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, response_date AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       cluster_id, count(*) AS checkins
FROM checkins WHERE cluster_id IS NOT NULL GROUP BY ALL
