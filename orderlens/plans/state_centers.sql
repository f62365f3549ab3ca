-- Exact median point per state of geolocation points inside the bounding box.
SELECT geolocation_state AS customer_state, quantile_cont(geolocation_lat, 0.5) AS lat, quantile_cont(geolocation_lng, 0.5) AS lng
FROM geo_points WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -32
GROUP BY geolocation_state
