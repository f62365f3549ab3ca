-- Mean per-order review of delivered, reviewed orders in six ordered delay bins.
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
SELECT CASE WHEN dd >= 8 THEN '8+ days early' WHEN dd >= 1 THEN '1–7 days early' WHEN dd = 0 THEN 'On the promised day'
            WHEN dd >= -5 THEN '1–5 days late' WHEN dd >= -10 THEN '6–10 days late' ELSE '11+ days late' END AS delay_bin,
  CASE WHEN dd >= 8 THEN 1 WHEN dd >= 1 THEN 2 WHEN dd = 0 THEN 3 WHEN dd >= -5 THEN 4 WHEN dd >= -10 THEN 5 ELSE 6 END AS bin_order,
  count(*)::BIGINT AS orders, avg(review_score) AS avg_review_score
FROM m WHERE delivered AND review_score IS NOT NULL GROUP BY 1, 2
