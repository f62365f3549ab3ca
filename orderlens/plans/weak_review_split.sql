-- Weak-review rates of delivered, reviewed orders, late versus on time.
WITH o AS (SELECT DISTINCT * FROM purchases),
r AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
d AS (SELECT r.score <= 2 AS weak, CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
      FROM o JOIN r USING (order_id)
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL AND r.score IS NOT NULL)
SELECT count(*)::BIGINT AS reviewed_orders, count(*) FILTER (WHERE weak)::BIGINT AS weak_orders,
  count(*) FILTER (WHERE weak) / nullif(count(*), 0) AS weak_rate,
  count(*) FILTER (WHERE late)::BIGINT AS late_reviewed,
  count(*) FILTER (WHERE late AND weak) / nullif(count(*) FILTER (WHERE late), 0) AS late_weak_rate,
  count(*) FILTER (WHERE NOT late)::BIGINT AS on_time_reviewed,
  count(*) FILTER (WHERE NOT late AND weak) / nullif(count(*) FILTER (WHERE NOT late), 0) AS on_time_weak_rate,
  count(*) FILTER (WHERE NOT late AND weak) / nullif(count(*) FILTER (WHERE weak), 0) AS weak_on_time_share
FROM d
