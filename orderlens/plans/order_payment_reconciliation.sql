-- Orders whose payments differ from their distinct lines' items plus freight.
WITH l AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS due, bool_or(freight_value IS NULL) AS no_freight FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1)
SELECT order_id, due, paid, coalesce(paid, 0) - coalesce(due, 0) AS difference,
  CASE WHEN due IS NULL THEN 'no lines' WHEN paid IS NULL THEN 'no payment' WHEN no_freight THEN 'freight missing' WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS issue
FROM l FULL JOIN p USING (order_id) WHERE due IS DISTINCT FROM paid
