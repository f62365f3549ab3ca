-- Weak reviews of punctual orders per category, seller and price quarter of the primary line.
WITH {audit_orders},
b AS (SELECT coalesce(category, 'unknown') AS category, seller_id, price, review_score <= 2 AS weak
      FROM delivered JOIN primary_lines USING (order_id) JOIN primary_categories USING (order_id) WHERE NOT late AND review_score IS NOT NULL),
cuts AS (SELECT quantile_disc(price, 0.25) AS a, quantile_disc(price, 0.5) AS b, quantile_disc(price, 0.75) AS c, avg(weak::INT) AS share FROM b),
f AS (SELECT 'category' AS factor, category AS value, weak FROM b UNION ALL SELECT 'seller', seller_id, weak FROM b
      UNION ALL SELECT 'price', CASE WHEN price <= cuts.a THEN '1' WHEN price <= cuts.b THEN '2' WHEN price <= cuts.c THEN '3' ELSE '4' END, weak FROM b, cuts)
SELECT factor, value, count(*) AS reviewed_orders, count(*) FILTER (weak) AS weak_orders, avg(weak::INT) AS weak_rate, avg(weak::INT) / nullif(any_value(share), 0) AS lift
FROM f, cuts GROUP BY 1, 2
