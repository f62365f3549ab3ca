-- Headline figures over one row per order, orders without lines included.
WITH {audit_orders}, v AS (SELECT order_id, sum(price) AS price FROM (SELECT DISTINCT order_id, order_item_id, price FROM order_lines) GROUP BY 1),
f AS (SELECT b.customer_unique_id AS person, coalesce(v.price, 0) AS price, a.* FROM audit_orders a JOIN orders_once o USING (order_id)
      LEFT JOIN buyers b ON b.customer_id = o.customer_id LEFT JOIN v USING (order_id)),
p AS (SELECT count(*) AS customers, avg((n > 1)::INT) AS repeat_rate FROM (SELECT person, count(*) AS n FROM f WHERE person IS NOT NULL GROUP BY 1))
SELECT sum(price)::DECIMAL(28, 2) AS revenue, count(*) AS orders, any_value(customers) AS customers, sum(price)::DOUBLE / count(*) AS avg_order_value,
  avg(review_score) AS avg_review, avg(actual) FILTER (delivered) AS avg_delivery_days, avg((dd < 0)::INT) FILTER (delivered) AS late_rate, any_value(repeat_rate) AS repeat_rate
FROM f, p
