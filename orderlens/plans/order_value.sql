-- Sum of item prices per order over distinct order lines; freight excluded.
SELECT order_id, sum(price) AS order_value
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
