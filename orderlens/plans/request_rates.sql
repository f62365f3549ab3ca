-- Requests per second and share of 5xx answers per service and minute.
SELECT service, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS requests,
  count(*) / 60.0::DOUBLE AS requests_per_second, count(*) FILTER (status BETWEEN 500 AND 599) AS errors, count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS error_share
FROM (SELECT DISTINCT event_id, service, ts, status FROM api_requests) GROUP BY ALL
