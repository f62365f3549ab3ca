-- Words of weak and other reviews, for late and on-time deliveries.
WITH {audit_orders},
r AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL)),
w AS (SELECT DISTINCT id, late, r.review_score <= 2 AS weak,
        lower(unnest(regexp_extract_all(concat_ws(' ', review_comment_title, review_comment_message), '\p{L}[\p{L}\p{M}]*'))) AS word
      FROM r JOIN delivered USING (order_id)),
t AS (SELECT late, avg(weak::INT) AS share FROM (SELECT DISTINCT id, late, weak FROM w) GROUP BY late)
SELECT late AS is_late, word, count(*) FILTER (weak) AS weak_reviews, count(*) FILTER (NOT weak) AS other_reviews, avg(weak::INT) / nullif(any_value(share), 0) AS lift
FROM w JOIN t USING (late) GROUP BY 1, 2
