-- Distinct events per service, method, raw route and status.
SELECT service, method, route, status, count(*)::BIGINT AS requests
FROM (SELECT DISTINCT * FROM api_requests) GROUP BY service, method, route, status
