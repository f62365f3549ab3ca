-- Latest status and share of healthy checks per instance and day.
SELECT service, instance, date_trunc('day', ts) AS window_start, count(*) AS checks, avg(coalesce(status = 200, false)::INT) AS healthy_share,
  max(ts) AS latest_ts, arg_max_null(status, (ts, event_id)) AS latest_status
FROM (SELECT DISTINCT event_id, service, instance, ts, status FROM api_requests WHERE method = 'GET' AND route = '/health') GROUP BY ALL
