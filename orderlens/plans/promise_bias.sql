-- Days by which the promised lead time exceeds the actual one, per region.
WITH {audit_orders}
SELECT region, avg(promised) AS avg_promised_lead_days, avg(actual) AS avg_actual_lead_days, avg(promised) - avg(actual) AS buffer_days
FROM delivered WHERE region IS NOT NULL GROUP BY region
