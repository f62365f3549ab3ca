-- States whose late rate is strictly above that of all deliveries.
WITH {audit_orders}, n AS (SELECT avg(late::INT) AS national_late_rate FROM delivered)
SELECT customer_state, region, count(*) AS delivered_orders, avg(late::INT) AS late_rate, any_value(national_late_rate) AS national_late_rate
FROM delivered, n WHERE region IS NOT NULL GROUP BY customer_state, region HAVING avg(late::INT) > any_value(national_late_rate)
