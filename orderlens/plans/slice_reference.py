"""DuckDB SQL stating what the dashboard tables of one selection return, used to test them."""

from __future__ import annotations

#: Orders of the chosen region and year (scoped) and, of these, those of the chosen delivery (view).
SELECTED_ORDERS = """
WITH o AS (SELECT DISTINCT * FROM purchases),
l AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_lines),
items AS (
  SELECT l.*, coalesce(n.product_category_name_english, 'unknown') AS category_english
  FROM l LEFT JOIN catalog_products p USING (product_id)
  LEFT JOIN category_names n ON n.product_category_name = p.product_category_name),
main AS (
  SELECT order_id, category_english AS category FROM items
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id, product_id, seller_id) = 1),
worth AS (SELECT order_id, sum(price) AS price FROM l GROUP BY order_id),
rv AS (SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
dated AS (
  SELECT *, order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL AS delivered FROM o),
frame AS (
  SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month, year(order_purchase_timestamp)::INT AS year,
    CASE WHEN customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast'
         WHEN customer_state IN ('PR','SC','RS') THEN 'South'
         WHEN customer_state IN ('DF','GO','MT','MS') THEN 'Central-West'
         WHEN customer_state IN ('BA','CE','PE','MA','PB','RN','AL','PI','SE') THEN 'Northeast'
         WHEN customer_state IN ('PA','AM','RO','AC','RR','AP','TO') THEN 'North' ELSE 'Other' END AS region,
    customer_state, customer_unique_id, coalesce(worth.price, 0) AS price,
    CASE WHEN delivered THEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE END AS is_late,
    CASE WHEN delivered THEN date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) END AS actual_days,
    review_score, category
  FROM dated LEFT JOIN buyers USING (customer_id) LEFT JOIN worth USING (order_id)
  LEFT JOIN rv USING (order_id) LEFT JOIN main USING (order_id)),
scoped AS (
  SELECT * FROM frame WHERE '{region}' IN ('All regions', region) AND '{year}' IN ('All years', year::VARCHAR)),
view AS (
  SELECT * FROM scoped WHERE '{delivery}' = 'All orders' OR is_late = ('{delivery}' = 'Late')),
paid AS (SELECT order_id, payment_type FROM order_payments WHERE payment_type <> 'not_defined'),
regions AS (
  SELECT region, coalesce(revenue, 0) AS revenue, orders, delivered_orders, late_rate
  FROM (SELECT region, sum(price) AS revenue, count(*) AS orders FROM view GROUP BY region)
  FULL JOIN (SELECT region, count(*) AS delivered_orders, avg(is_late::INT) AS late_rate
             FROM scoped WHERE is_late IS NOT NULL GROUP BY region) USING (region)
  WHERE region <> 'Other')
"""

#: Each table over the selected orders. Tables other than the frame are empty when no order is in view.
TABLES = {
    "commerce_frame": "SELECT * FROM frame",
    "slice_kpis": """
        SELECT sum(price) AS revenue, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
          sum(price)::DOUBLE / count(*) AS avg_order_value, avg(review_score) AS avg_review, avg(actual_days) AS avg_delivery_days,
          (SELECT avg((n > 1)::INT) FROM (SELECT count(*) AS n FROM view WHERE customer_unique_id IS NOT NULL
                                          GROUP BY customer_unique_id)) AS repeat_rate,
          avg(review_score) FILTER (NOT is_late) AS on_time_score, avg(review_score) FILTER (is_late) AS late_score,
          (SELECT avg(is_late::INT) FROM scoped) AS late_rate
        FROM view HAVING count(*) > 0""",
    "slice_regions": "SELECT * FROM regions",
    "slice_top_states": """
        SELECT row_number() OVER (ORDER BY delivered_orders DESC, customer_state) AS rank, *
        FROM (SELECT customer_state, count(*) AS delivered_orders, avg(is_late::INT) AS late_rate
              FROM scoped WHERE is_late IS NOT NULL AND customer_state IS NOT NULL GROUP BY customer_state)
        QUALIFY rank <= 8""",
    "slice_promise_split": """
        SELECT promise, coalesce(sum(price), 0) AS revenue, count(order_id) AS orders
        FROM (VALUES ('On time', false), ('Late', true), ('No arrival', NULL)) AS p(promise, late)
        LEFT JOIN view ON is_late IS NOT DISTINCT FROM late GROUP BY promise""",
    "slice_by_year": "SELECT year, count(*) AS orders, sum(price) AS revenue FROM view GROUP BY year",
    "slice_trip_length": """
        SELECT region, avg(actual_days) AS avg_days, count(*) AS orders FROM scoped WHERE actual_days IS NOT NULL GROUP BY region""",
    "slice_region_scores": """
        SELECT region, avg(review_score) AS avg_review, count(*) AS orders FROM scoped WHERE review_score IS NOT NULL GROUP BY region""",
    "slice_weak_reviews": """
        SELECT coalesce(region, 'All regions') AS region, avg((review_score <= 2)::INT) AS weak_rate, count(*) AS orders
        FROM scoped WHERE review_score IS NOT NULL GROUP BY GROUPING SETS ((region), ()) HAVING count(*) > 0""",
    "slice_monthly": """
        SELECT month, count(*) AS orders, sum(price) AS revenue FROM view
        WHERE '{year}' <> 'All years' OR month BETWEEN '2017-01' AND '2018-08' GROUP BY month""",
    "slice_trend": """
        SELECT month, avg(is_late::INT) AS late_rate, avg((review_score <= 2)::INT) AS weak_share FROM scoped
        WHERE '{year}' <> 'All years' OR month BETWEEN '2017-01' AND '2018-08'
        GROUP BY month HAVING count(is_late) > 0 AND count(review_score) > 0""",
    "slice_top_categories": """
        SELECT row_number() OVER (ORDER BY revenue DESC, category_english) AS rank, *
        FROM (SELECT category_english, sum(price) AS revenue FROM items SEMI JOIN view USING (order_id) GROUP BY category_english)
        QUALIFY rank <= 8""",
    "slice_late_categories": """
        SELECT row_number() OVER (ORDER BY late_rate DESC, orders DESC, category) AS rank, *
        FROM (SELECT category, count(*) AS orders, avg(is_late::INT) AS late_rate, avg(review_score) AS avg_review
              FROM scoped WHERE is_late IS NOT NULL AND category IS NOT NULL GROUP BY category HAVING count(*) >= 100)
        QUALIFY rank <= 8""",
    "slice_score_histogram": """
        SELECT least(greatest(round_even(review_score, 0), 1), 5)::INT AS stars, count(*) AS orders
        FROM view WHERE review_score IS NOT NULL GROUP BY stars""",
    "slice_payment_mix": "SELECT payment_type, count(*) AS records FROM paid SEMI JOIN view USING (order_id) GROUP BY payment_type",
    "slice_payment_late_rate": """
        SELECT payment_type, count(*) AS records, avg(is_late::INT) AS late_rate
        FROM paid JOIN scoped USING (order_id) WHERE is_late IS NOT NULL GROUP BY payment_type""",
    "slice_highlights": """
        SELECT (SELECT region FROM regions ORDER BY revenue DESC, region LIMIT 1) AS top_region,
          max(revenue)::DOUBLE / sum(revenue)::DOUBLE AS top_region_share,
          (SELECT region FROM regions WHERE delivered_orders >= 100 ORDER BY late_rate DESC, region LIMIT 1) AS worst_region,
          (SELECT max(late_rate) FROM regions WHERE delivered_orders >= 100) AS worst_late_rate
        FROM regions HAVING sum(revenue) > 0""",
}


def slice_sql(table: str, region: str = "All regions", year: str = "All years", delivery: str = "All orders") -> str:
    """SQL for one table of one selection over the raw tables."""
    body = TABLES[table] if table == "commerce_frame" else f"SELECT * FROM ({TABLES[table]}) WHERE EXISTS (FROM view)"
    return (SELECTED_ORDERS + body).replace("{region}", region).replace("{year}", year).replace("{delivery}", delivery)
