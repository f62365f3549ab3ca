-- People with more than one order among all people.
WITH p AS (SELECT customer_unique_id, count(*) AS n FROM buyers GROUP BY customer_unique_id)
SELECT count(*)::BIGINT AS customers, count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
  count(*) FILTER (WHERE n > 1) / count(*) AS repeat_rate FROM p
