-- States by late deliveries times the share of weak reviews.
WITH {audit_orders},
s AS (SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (late) AS late_orders, count(review_score) AS reviewed_orders,
        avg((review_score <= 2)::INT) AS weak_share FROM delivered WHERE region IS NOT NULL GROUP BY 1)
SELECT *, late_orders * weak_share AS priority, delivered_orders < 100 AS low_confidence,
  rank() OVER (ORDER BY late_orders * weak_share DESC NULLS LAST)::INT AS priority_rank FROM s
