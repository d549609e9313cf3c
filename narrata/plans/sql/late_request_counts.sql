WITH per_req AS (
  SELECT channel, request_id, count(*) AS n,
         max((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000.0) AS delay
  FROM scoring_requests GROUP BY channel, request_id
)
SELECT channel, sum(n) AS deliveries, count(*) AS requests,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS redelivered,
       sum(CASE WHEN delay > 3600 THEN 1 ELSE 0 END) AS late,
       max(delay) AS max_delay_seconds
FROM per_req GROUP BY channel
