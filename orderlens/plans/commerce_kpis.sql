-- Headline commerce figures from the raw tables, each at its own grain.
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT * FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT (SELECT sum(price) FROM l)::DECIMAL(28,2) AS revenue,
  (SELECT count(*) FROM o)::BIGINT AS orders,
  (SELECT count(DISTINCT customer_unique_id) FROM buyers)::BIGINT AS customers,
  (SELECT sum(price)::DOUBLE / count(DISTINCT order_id) FROM l) AS avg_order_value,
  (SELECT avg(review_score) FROM (SELECT DISTINCT * FROM order_reviews)) AS avg_review,
  (SELECT avg(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))) FROM d) AS avg_delivery_days,
  (SELECT avg(CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 1 ELSE 0 END) FROM d) AS late_rate
