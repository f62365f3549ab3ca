-- Delivered orders per mapped state: counts, rates, mean and exact median delay, review and lead times.
WITH o AS (SELECT DISTINCT * FROM purchases),
rv AS (SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
m AS (
  SELECT o.order_id, b.customer_state,
    CASE WHEN b.customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
         WHEN b.customer_state IN ('PR','SC','RS') THEN 'South'
         WHEN b.customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
         WHEN b.customer_state IN ('BA','CE','PE','MA','PB','RN','AL','PI','SE') THEN 'Northeast'
         WHEN b.customer_state IN ('PA','AM','RO','AC','RR','AP','TO') THEN 'North' END AS region,
    rv.review_score,
    (o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL) AS delivered,
    date_diff('day', CAST(o.order_delivered_customer_date AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS dd,
    date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS actual_lead,
    date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS promised_lead
  FROM o LEFT JOIN buyers b USING (customer_id) LEFT JOIN rv USING (order_id)
)
SELECT customer_state, region, count(*)::BIGINT AS delivered_orders,
  count(*) FILTER (WHERE dd < 0)::BIGINT AS late_orders,
  count(*) FILTER (WHERE dd < -5)::BIGINT AS super_late_orders,
  avg(dd) AS avg_days_difference, quantile_cont(dd, 0.5) AS median_days_difference,
  avg(review_score) AS avg_review_score, avg(actual_lead) AS avg_actual_lead_days,
  avg(promised_lead) AS avg_promised_lead_days,
  count(*) FILTER (WHERE dd < 0) / count(*) AS late_rate,
  count(*) FILTER (WHERE dd < -5) / count(*) AS super_late_rate
FROM m WHERE delivered AND region IS NOT NULL GROUP BY customer_state, region
