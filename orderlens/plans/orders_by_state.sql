-- Distinct orders per customer state as written.
SELECT b.customer_state, count(*)::BIGINT AS orders
FROM (SELECT DISTINCT order_id, customer_id FROM purchases) o JOIN buyers b USING (customer_id)
WHERE b.customer_state IS NOT NULL GROUP BY b.customer_state
