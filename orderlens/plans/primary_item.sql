-- Each order's highest-priced distinct line with its English category ('unknown' when missing).
WITH l AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_lines),
c AS (SELECT l.*, coalesce(n.product_category_name_english, 'unknown') AS category_english
      FROM l LEFT JOIN catalog_products p USING (product_id) LEFT JOIN category_names n ON n.product_category_name = p.product_category_name),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id, product_id, seller_id) AS rn FROM c)
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, category_english FROM r WHERE rn = 1
