-- Counts of repeated ids, missing dates, impossible arrivals and odd scores.
WITH o AS (SELECT DISTINCT * FROM purchases), r AS (SELECT DISTINCT * FROM order_reviews),
many AS (SELECT count(*) AS n FROM (SELECT order_id FROM purchases GROUP BY 1 HAVING count(*) > 1)),
several AS (SELECT count(*) AS n FROM (SELECT order_id FROM r GROUP BY 1 HAVING count(*) > 1)),
ids AS (SELECT count(*) AS n FROM (SELECT review_id FROM r GROUP BY 1 HAVING count(*) > 1))
SELECT a.orders, (SELECT n FROM many) AS repeated_order_ids, a.missing_promised_date, a.delivered_without_arrival, a.arrival_before_purchase,
  b.review_rows, b.reviewed_orders, (SELECT n FROM several) AS orders_with_several_reviews, (SELECT n FROM ids) AS repeated_review_ids,
  b.score_out_of_range, b.null_scores, a.first_purchase, a.last_purchase
FROM (SELECT count(*) AS orders, count(*) FILTER (order_estimated_delivery_date IS NULL) AS missing_promised_date,
        count(*) FILTER (order_status = 'delivered' AND order_delivered_customer_date IS NULL) AS delivered_without_arrival,
        count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) AS arrival_before_purchase,
        min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase FROM o) a,
     (SELECT count(*) AS review_rows, count(DISTINCT order_id) AS reviewed_orders, count(*) FILTER (review_score NOT BETWEEN 1 AND 5) AS score_out_of_range,
        count(*) FILTER (review_score IS NULL) AS null_scores FROM r) b
