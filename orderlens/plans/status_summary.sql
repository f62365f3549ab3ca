-- Orders per delivery status and share of all orders; four rows, null when a status is absent.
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
s AS (SELECT CASE WHEN NOT delivered THEN 'Not Delivered' WHEN dd >= 0 THEN 'On Time' WHEN dd >= -5 THEN 'Late' ELSE 'Super Late' END AS st FROM m),
names AS (SELECT * FROM (VALUES ('On Time'), ('Late'), ('Super Late'), ('Not Delivered')) t(delivery_status)),
c AS (SELECT st, count(*) AS n FROM s GROUP BY st)
SELECT names.delivery_status, c.n::BIGINT AS orders, c.n / (SELECT count(*) FROM s) AS share_of_all_orders
FROM names LEFT JOIN c ON c.st = names.delivery_status
