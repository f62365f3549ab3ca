-- Orders, item revenue, late rate and weak-review share per purchase month from 2017-01 to 2018-08.
WITH o AS (SELECT DISTINCT * FROM purchases),
v AS (SELECT order_id, sum(price) AS value FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
r AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
f AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, v.value, r.score,
    (o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL) AS delivered,
    CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM o LEFT JOIN v USING (order_id) LEFT JOIN r USING (order_id))
SELECT month, count(*)::BIGINT AS orders, coalesce(sum(value), 0)::DECIMAL(28,2) AS revenue,
  avg(CASE WHEN delivered THEN CAST(late AS INT) END) AS late_rate,
  avg(CASE WHEN delivered AND score IS NOT NULL THEN CAST(score <= 2 AS INT) END) AS negative_share
FROM f WHERE month BETWEEN '2017-01' AND '2018-08' GROUP BY month
