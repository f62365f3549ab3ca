-- Late orders, missed handovers, transit days and distance per seller and customer state.
WITH {audit_orders},
l AS (SELECT order_id, seller_id, shipping_limit_date FROM (SELECT DISTINCT * FROM order_lines)
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id, product_id, seller_id) = 1),
z AS (SELECT geolocation_zip_code_prefix AS zip, radians(quantile_cont(geolocation_lat, 0.5)) AS lat, radians(quantile_cont(geolocation_lng, 0.5)) AS lng
      FROM geo_points WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -32 GROUP BY 1),
o AS (SELECT seller_state, d.customer_state, late, coalesce(order_delivered_carrier_date > shipping_limit_date, false) AS missed,
        date_diff('day', order_delivered_carrier_date::DATE, order_delivered_customer_date::DATE) AS transit,
        6371 * atan2(sqrt(pow(cos(b.lat) * sin(a.lng - b.lng), 2) + pow(cos(a.lat) * sin(b.lat) - sin(a.lat) * cos(b.lat) * cos(a.lng - b.lng), 2)),
          sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng)) AS km
      FROM delivered d JOIN orders_once USING (order_id) JOIN buyers USING (customer_id) JOIN l USING (order_id) JOIN sellers USING (seller_id)
      LEFT JOIN z a ON a.zip = seller_zip_code_prefix LEFT JOIN z b ON b.zip = customer_zip_code_prefix WHERE d.customer_state IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS delivered_orders, count(*) FILTER (late) AS late_orders, count(*) FILTER (missed) AS missed_handovers,
  count(*) FILTER (missed AND late) AS late_missed_handovers, avg(transit) AS avg_transit_days, count(km) AS located_orders, avg(km) AS avg_distance_km
FROM o GROUP BY 1, 2
