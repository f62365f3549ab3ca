-- The eight states with the highest late rate.
WITH {audit_orders}, s AS (SELECT customer_state, region, count(*) AS delivered_orders, avg(late::INT) AS late_rate FROM delivered WHERE region IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY late_rate DESC, delivered_orders DESC, customer_state)::INT AS rank, * FROM s QUALIFY rank <= 8
