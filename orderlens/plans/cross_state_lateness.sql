-- Late rate where the primary line's seller is in the buyer's state, and where not.
WITH {audit_orders}
SELECT seller_state = customer_state AS same_state, count(*) AS orders, avg(late::INT) AS late_rate
FROM delivered JOIN primary_lines USING (order_id) JOIN sellers USING (seller_id) WHERE customer_state IS NOT NULL GROUP BY 1
