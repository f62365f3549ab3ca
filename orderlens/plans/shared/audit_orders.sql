orders_once AS (SELECT DISTINCT * FROM purchases),
review_means AS (SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
regions AS (
  SELECT unnest(string_split('SP RJ MG ES', ' ')) AS customer_state, 'Southeast' AS region
  UNION ALL SELECT unnest(string_split('PR SC RS', ' ')) AS customer_state, 'South' AS region
  UNION ALL SELECT unnest(string_split('DF GO MT MS', ' ')) AS customer_state, 'Central-West' AS region
  UNION ALL SELECT unnest(string_split('BA CE PE MA PB RN AL PI SE', ' ')) AS customer_state, 'Northeast' AS region
  UNION ALL SELECT unnest(string_split('PA AM RO AC RR AP TO', ' ')) AS customer_state, 'North' AS region),
audit_orders AS (
  SELECT o.order_id, o.order_purchase_timestamp AS purchased, b.customer_state, r.region, m.review_score, o.delivered, o.dd, o.actual, o.promised,
    CASE WHEN NOT o.delivered THEN 'Not Delivered' WHEN o.dd >= 0 THEN 'On Time' WHEN o.dd >= -5 THEN 'Late' ELSE 'Super Late' END AS status
  FROM (SELECT *,
      coalesce(order_status = 'delivered', false) AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AS delivered,
      date_diff('day', order_delivered_customer_date::DATE, order_estimated_delivery_date::DATE) AS dd,
      date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS actual,
      date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) AS promised
    FROM orders_once) o
  LEFT JOIN buyers b USING (customer_id) LEFT JOIN regions r USING (customer_state) LEFT JOIN review_means m USING (order_id)),
delivered AS (SELECT *, dd < 0 AS late, dd < -5 AS super_late FROM audit_orders WHERE delivered),
primary_lines AS (
  SELECT order_id, seller_id, product_id, price FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price FROM order_lines)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id, product_id, seller_id) = 1),
primary_categories AS (
  SELECT l.order_id, n.product_category_name_english AS category
  FROM primary_lines l LEFT JOIN catalog_products p USING (product_id) LEFT JOIN category_names n USING (product_category_name)),
categories AS (
  SELECT coalesce(category, 'unknown') AS category_english, count(*) AS delivered_orders, avg(late::INT) AS late_rate, avg(super_late::INT) AS super_late_rate,
    avg(review_score) AS avg_review_score, avg(dd) AS avg_days_difference
  FROM delivered LEFT JOIN primary_categories USING (order_id) GROUP BY 1)
