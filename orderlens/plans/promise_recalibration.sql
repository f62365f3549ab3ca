-- The lead time that 95 % of earlier deliveries needed, per state and crossing, checked on later ones.
WITH {audit_orders},
f AS (SELECT customer_state, seller_state <> customer_state AS crosses_state, purchased < TIMESTAMP '2018-01-01' AS train, actual, promised, late
      FROM delivered JOIN primary_lines USING (order_id) JOIN sellers USING (seller_id)
      WHERE region IS NOT NULL AND promised BETWEEN 0 AND 120 AND purchased < TIMESTAMP '2018-09-01'),
d AS (SELECT customer_state, crosses_state, greatest(actual, 0) AS days, cume_dist() OVER (PARTITION BY customer_state, crosses_state ORDER BY greatest(actual, 0)) AS done FROM f WHERE train),
r AS (SELECT customer_state, crosses_state, min(days) AS days FROM d WHERE done >= 0.95 GROUP BY ALL)
SELECT customer_state, crosses_state, count(*) FILTER (train) AS train_orders, count(*) FILTER (NOT train) AS test_orders, any_value(days)::INT AS recommended_lead_days,
  avg(promised) FILTER (NOT train) AS avg_promised_lead_days, avg(late::INT) FILTER (NOT train) AS promised_late_rate,
  avg((actual > days)::INT) FILTER (NOT train) AS recommended_late_rate
FROM f LEFT JOIN r USING (customer_state, crosses_state) GROUP BY ALL
