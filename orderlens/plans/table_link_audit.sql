-- Orphans, childless parents and repeated parents of each link between the order tables.
SELECT 'purchases.customer_id' AS link, coalesce(sum(n), 0)::BIGINT AS child_rows, coalesce(sum(n) FILTER (c.customer_id IS NULL AND n > 0), 0)::BIGINT AS null_rows,
  coalesce(sum(n) FILTER (c.customer_id IS NOT NULL AND p.customer_id IS NULL), 0)::BIGINT AS orphan_rows, count(*) FILTER (c.customer_id IS NOT NULL AND p.customer_id IS NULL) AS orphan_keys,
  count(*) FILTER (p.customer_id IS NOT NULL AND n IS NULL) AS childless_parents, count(*) FILTER (p.customer_id IS NOT NULL AND n > 1) AS repeated_parents,
  count(*) FILTER (p.customer_id IS NOT NULL AND n > 1) = 0 AS one_to_one
FROM (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1) c FULL JOIN (SELECT DISTINCT customer_id FROM buyers) p ON c.customer_id = p.customer_id
UNION ALL
SELECT 'order_reviews.order_id' AS link, coalesce(sum(n), 0)::BIGINT AS child_rows, coalesce(sum(n) FILTER (c.order_id IS NULL AND n > 0), 0)::BIGINT AS null_rows,
  coalesce(sum(n) FILTER (c.order_id IS NOT NULL AND p.order_id IS NULL), 0)::BIGINT AS orphan_rows, count(*) FILTER (c.order_id IS NOT NULL AND p.order_id IS NULL) AS orphan_keys,
  count(*) FILTER (p.order_id IS NOT NULL AND n IS NULL) AS childless_parents, count(*) FILTER (p.order_id IS NOT NULL AND n > 1) AS repeated_parents,
  count(*) FILTER (p.order_id IS NOT NULL AND n > 1) = 0 AS one_to_one
FROM (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1) c FULL JOIN (SELECT DISTINCT order_id FROM purchases) p ON c.order_id = p.order_id
UNION ALL
SELECT 'order_lines.order_id' AS link, coalesce(sum(n), 0)::BIGINT AS child_rows, coalesce(sum(n) FILTER (c.order_id IS NULL AND n > 0), 0)::BIGINT AS null_rows,
  coalesce(sum(n) FILTER (c.order_id IS NOT NULL AND p.order_id IS NULL), 0)::BIGINT AS orphan_rows, count(*) FILTER (c.order_id IS NOT NULL AND p.order_id IS NULL) AS orphan_keys,
  count(*) FILTER (p.order_id IS NOT NULL AND n IS NULL) AS childless_parents, count(*) FILTER (p.order_id IS NOT NULL AND n > 1) AS repeated_parents,
  count(*) FILTER (p.order_id IS NOT NULL AND n > 1) = 0 AS one_to_one
FROM (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1) c FULL JOIN (SELECT DISTINCT order_id FROM purchases) p ON c.order_id = p.order_id
UNION ALL
SELECT 'order_payments.order_id' AS link, coalesce(sum(n), 0)::BIGINT AS child_rows, coalesce(sum(n) FILTER (c.order_id IS NULL AND n > 0), 0)::BIGINT AS null_rows,
  coalesce(sum(n) FILTER (c.order_id IS NOT NULL AND p.order_id IS NULL), 0)::BIGINT AS orphan_rows, count(*) FILTER (c.order_id IS NOT NULL AND p.order_id IS NULL) AS orphan_keys,
  count(*) FILTER (p.order_id IS NOT NULL AND n IS NULL) AS childless_parents, count(*) FILTER (p.order_id IS NOT NULL AND n > 1) AS repeated_parents,
  count(*) FILTER (p.order_id IS NOT NULL AND n > 1) = 0 AS one_to_one
FROM (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1) c FULL JOIN (SELECT DISTINCT order_id FROM purchases) p ON c.order_id = p.order_id
UNION ALL
SELECT 'order_lines.product_id' AS link, coalesce(sum(n), 0)::BIGINT AS child_rows, coalesce(sum(n) FILTER (c.product_id IS NULL AND n > 0), 0)::BIGINT AS null_rows,
  coalesce(sum(n) FILTER (c.product_id IS NOT NULL AND p.product_id IS NULL), 0)::BIGINT AS orphan_rows, count(*) FILTER (c.product_id IS NOT NULL AND p.product_id IS NULL) AS orphan_keys,
  count(*) FILTER (p.product_id IS NOT NULL AND n IS NULL) AS childless_parents, count(*) FILTER (p.product_id IS NOT NULL AND n > 1) AS repeated_parents,
  count(*) FILTER (p.product_id IS NOT NULL AND n > 1) = 0 AS one_to_one
FROM (SELECT product_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1) c FULL JOIN (SELECT DISTINCT product_id FROM catalog_products) p ON c.product_id = p.product_id
UNION ALL
SELECT 'order_lines.seller_id' AS link, coalesce(sum(n), 0)::BIGINT AS child_rows, coalesce(sum(n) FILTER (c.seller_id IS NULL AND n > 0), 0)::BIGINT AS null_rows,
  coalesce(sum(n) FILTER (c.seller_id IS NOT NULL AND p.seller_id IS NULL), 0)::BIGINT AS orphan_rows, count(*) FILTER (c.seller_id IS NOT NULL AND p.seller_id IS NULL) AS orphan_keys,
  count(*) FILTER (p.seller_id IS NOT NULL AND n IS NULL) AS childless_parents, count(*) FILTER (p.seller_id IS NOT NULL AND n > 1) AS repeated_parents,
  count(*) FILTER (p.seller_id IS NOT NULL AND n > 1) = 0 AS one_to_one
FROM (SELECT seller_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1) c FULL JOIN (SELECT DISTINCT seller_id FROM sellers) p ON c.seller_id = p.seller_id
UNION ALL
SELECT 'catalog_products.product_category_name' AS link, coalesce(sum(n), 0)::BIGINT AS child_rows, coalesce(sum(n) FILTER (c.product_category_name IS NULL AND n > 0), 0)::BIGINT AS null_rows,
  coalesce(sum(n) FILTER (c.product_category_name IS NOT NULL AND p.product_category_name IS NULL), 0)::BIGINT AS orphan_rows, count(*) FILTER (c.product_category_name IS NOT NULL AND p.product_category_name IS NULL) AS orphan_keys,
  count(*) FILTER (p.product_category_name IS NOT NULL AND n IS NULL) AS childless_parents, count(*) FILTER (p.product_category_name IS NOT NULL AND n > 1) AS repeated_parents,
  count(*) FILTER (p.product_category_name IS NOT NULL AND n > 1) = 0 AS one_to_one
FROM (SELECT product_category_name, count(*) AS n FROM (SELECT DISTINCT * FROM catalog_products) GROUP BY 1) c FULL JOIN (SELECT DISTINCT product_category_name FROM category_names) p ON c.product_category_name = p.product_category_name
