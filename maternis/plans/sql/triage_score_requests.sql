-- One decision per correlation id from its first delivery: expired, malformed, rejected or valid.
WITH v AS ({{validate_score_requests}}),
deliveries AS (
  SELECT r.*, v.errors, v.valid,
         coalesce(json_valid(r.body) AND json_type(CASE WHEN json_valid(r.body) THEN r.body END) = 'OBJECT', false) AS is_object,
         row_number() OVER (PARTITION BY r.correlation_id ORDER BY r.received_at, r.message_id) AS k,
         count(*) OVER (PARTITION BY r.correlation_id) AS deliveries
  FROM score_requests r JOIN v ON v.message_id = r.message_id
), first AS (
  SELECT *, CASE WHEN epoch_us(received_at) - epoch_us(published_at) > 30000000 THEN 'expired'
                 WHEN NOT is_object THEN 'malformed' WHEN NOT valid THEN 'rejected' ELSE 'valid' END AS status
  FROM deliveries WHERE k = 1
)
SELECT correlation_id, message_id, status,
       CASE WHEN status = 'rejected' THEN errors WHEN status = 'malformed' THEN ['malformed_json']
            ELSE CAST([] AS VARCHAR[]) END AS errors,
       deliveries
FROM first
