-- The product category with the smallest share of high-protein, low-sugar products.
WITH c AS (
  SELECT proteins_100g >= 10 AND sugars_100g < 5 AS hit,
    list_filter(list_transform(string_split(categories_tags, ','), lambda t: regexp_replace(lower(trim(t)), '^[^:]*:', '')), lambda t: t <> '') AS tags
  FROM (SELECT DISTINCT * FROM food_products)
  WHERE regexp_replace(product_name, '^\s+|\s+$', '', 'g') <> '' AND sugars_100g BETWEEN 0 AND 100 AND proteins_100g BETWEEN 0 AND 100
    AND coalesce(fat_100g, 0) BETWEEN 0 AND 100 AND coalesce(carbohydrates_100g, 0) BETWEEN 0 AND 100
    AND sugars_100g + proteins_100g + coalesce(fat_100g, 0) + coalesce(carbohydrates_100g, 0) <= 100),
b AS (SELECT hit, CASE
    WHEN len(list_filter(tags, lambda t: regexp_matches(t, 'snack|biscuit|cookie|bar'))) > 0 THEN 'Snacks'
    WHEN len(list_filter(tags, lambda t: regexp_matches(t, 'dair|yogurt|cheese|lacteo|milk'))) > 0 THEN 'Dairy'
    WHEN len(list_filter(tags, lambda t: regexp_matches(t, 'beverage|soda|juice|drink|getranke'))) > 0 THEN 'Beverages'
    WHEN len(list_filter(tags, lambda t: regexp_matches(t, 'cereal'))) > 0 THEN 'Cereals'
    WHEN len(list_filter(tags, lambda t: regexp_matches(t, 'plant|legume|nut'))) > 0 THEN 'Plant-based'
    WHEN len(list_filter(tags, lambda t: regexp_matches(t, 'meal|frozen|meat|sauce'))) > 0 THEN 'Meals' ELSE 'Other' END AS category FROM c)
SELECT category, count(*) AS products, count(*) FILTER (hit) AS target_products, count(*) FILTER (hit) / count(*) AS gap_share, 10.0::DOUBLE AS protein_min_g, 5.0::DOUBLE AS sugar_max_g
FROM b GROUP BY category ORDER BY gap_share, category LIMIT 1
