-- The ten categories with the highest late rate among those with 200 deliveries.
WITH {audit_orders}
SELECT row_number() OVER (ORDER BY late_rate DESC, delivered_orders DESC, category_english)::INT AS rank, category_english, delivered_orders, late_rate, avg_review_score
FROM categories WHERE delivered_orders >= 200 QUALIFY rank <= 10
