-- Headline figures of all orders; the late score covers late and super-late deliveries together.
WITH {audit_orders}
SELECT count(*) FILTER (delivered) AS delivered_orders, count(*) FILTER (delivered AND dd < 0) / nullif(count(*) FILTER (delivered), 0) AS late_rate,
  count(*) FILTER (delivered AND dd < -5) / nullif(count(*) FILTER (delivered), 0) AS super_late_rate,
  nullif(count(*) FILTER (NOT delivered), 0) AS not_delivered, avg(review_score) FILTER (status = 'On Time') AS on_time_score,
  avg(review_score) FILTER (status = 'Super Late') AS super_late_score, avg(review_score) FILTER (delivered AND dd < 0) AS late_score
FROM audit_orders
