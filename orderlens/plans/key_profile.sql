-- Rows, distinct keys and repeated keys of each order table.
SELECT 'purchases' AS table_name, 'order_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(order_id) AS distinct_keys, count(order_id) FILTER (n > 1) AS repeated_keys FROM (SELECT order_id, count(*) AS n FROM purchases GROUP BY 1)
UNION ALL SELECT 'buyers' AS table_name, 'customer_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(customer_id) AS distinct_keys, count(customer_id) FILTER (n > 1) AS repeated_keys FROM (SELECT customer_id, count(*) AS n FROM buyers GROUP BY 1)
UNION ALL SELECT 'buyers' AS table_name, 'customer_unique_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(customer_unique_id) AS distinct_keys, count(customer_unique_id) FILTER (n > 1) AS repeated_keys FROM (SELECT customer_unique_id, count(*) AS n FROM buyers GROUP BY 1)
UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(order_id) AS distinct_keys, count(order_id) FILTER (n > 1) AS repeated_keys FROM (SELECT order_id, count(*) AS n FROM order_reviews GROUP BY 1)
UNION ALL SELECT 'order_reviews' AS table_name, 'review_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(review_id) AS distinct_keys, count(review_id) FILTER (n > 1) AS repeated_keys FROM (SELECT review_id, count(*) AS n FROM order_reviews GROUP BY 1)
UNION ALL SELECT 'order_lines' AS table_name, 'order_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(order_id) AS distinct_keys, count(order_id) FILTER (n > 1) AS repeated_keys FROM (SELECT order_id, count(*) AS n FROM order_lines GROUP BY 1)
UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(order_id) AS distinct_keys, count(order_id) FILTER (n > 1) AS repeated_keys FROM (SELECT order_id, count(*) AS n FROM order_payments GROUP BY 1)
UNION ALL SELECT 'catalog_products' AS table_name, 'product_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(product_id) AS distinct_keys, count(product_id) FILTER (n > 1) AS repeated_keys FROM (SELECT product_id, count(*) AS n FROM catalog_products GROUP BY 1)
UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS key_column, coalesce(sum(n), 0)::BIGINT AS "rows", count(seller_id) AS distinct_keys, count(seller_id) FILTER (n > 1) AS repeated_keys FROM (SELECT seller_id, count(*) AS n FROM sellers GROUP BY 1)
