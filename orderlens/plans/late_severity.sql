-- Days late of late deliveries per mapped region and over all regions.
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
),
late AS (SELECT region, -dd AS days_late FROM m WHERE delivered AND dd < 0)
SELECT region, count(*)::BIGINT AS late_orders, avg(days_late) AS mean_days_late,
  quantile_cont(days_late, 0.5) AS median_days_late, max(days_late)::INT AS max_days_late,
  count(*) FILTER (WHERE days_late >= 10)::BIGINT AS orders_10_plus_days_late
FROM late WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'All regions', count(*)::BIGINT, avg(days_late), quantile_cont(days_late, 0.5), max(days_late)::INT,
  count(*) FILTER (WHERE days_late >= 10)::BIGINT
FROM late
