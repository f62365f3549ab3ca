-- Late rates at the median point of each state.
WITH {audit_orders}, n AS (SELECT avg(late::INT) AS national FROM delivered),
s AS (SELECT customer_state, region, count(*) AS delivered_orders, avg(late::INT) AS late_rate FROM delivered WHERE region IS NOT NULL GROUP BY ALL),
c AS (SELECT geolocation_state AS customer_state, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geo_points
      WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -32 GROUP BY 1)
SELECT customer_state, region, delivered_orders, late_rate, lat, lng, late_rate > national AS above_national FROM s JOIN c USING (customer_state), n
