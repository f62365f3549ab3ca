-- Five-minute windows, one starting every minute, in which more than 5 % of the answers were 5xx.
SELECT service, time_bucket(INTERVAL 1 MINUTE, ts) - k * INTERVAL 1 MINUTE AS window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS requests,
  count(*) FILTER (status BETWEEN 500 AND 599) AS errors, count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS error_share, 'warning' AS severity
FROM (SELECT DISTINCT event_id, service, ts, status FROM api_requests), range(5) r(k)
GROUP BY service, window_start HAVING error_share > 0.05
