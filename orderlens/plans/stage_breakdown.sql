-- Mean handling and transit days of delivered orders with a carrier date, on time versus late.
WITH o AS (SELECT DISTINCT * FROM purchases),
d AS (
  SELECT date_diff('day', CAST(order_delivered_customer_date AS DATE), CAST(order_estimated_delivery_date AS DATE)) < 0 AS is_late,
    date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_carrier_date AS DATE)) AS handling,
    date_diff('day', CAST(order_delivered_carrier_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS transit
  FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL)
SELECT is_late, CASE WHEN is_late THEN 'Late' ELSE 'On time' END AS "group", count(*)::BIGINT AS orders,
  avg(handling) AS handling_days, avg(transit) AS transit_days
FROM d GROUP BY is_late
