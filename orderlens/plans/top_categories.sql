-- Top eight English categories by item revenue over distinct order lines.
WITH l AS (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_lines),
c AS (SELECT coalesce(n.product_category_name_english, 'unknown') AS category_english, sum(l.price) AS revenue
      FROM l LEFT JOIN catalog_products p USING (product_id) LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
      GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category_english) AS INT) AS rank, category_english, revenue::DECIMAL(28,2) AS revenue
FROM c ORDER BY revenue DESC, category_english LIMIT 8
