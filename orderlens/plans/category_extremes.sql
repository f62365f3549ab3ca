-- First and last eight categories by late rate; with few categories some appear under both labels.
WITH {audit_orders}, c AS (SELECT category_english, delivered_orders, late_rate FROM categories WHERE delivered_orders >= 200)
SELECT * FROM (SELECT 'Highest late rate' AS label, * FROM c ORDER BY late_rate DESC, category_english LIMIT 8)
UNION ALL SELECT * FROM (SELECT 'Lowest late rate' AS label, * FROM c ORDER BY late_rate, category_english DESC LIMIT 8)
