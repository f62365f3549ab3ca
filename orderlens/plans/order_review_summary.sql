-- One row per reviewed order: mean of non-null scores, distinct review rows, latest review date.
SELECT order_id, avg(review_score) AS review_score, count(*)::BIGINT AS review_rows,
  max(review_creation_date) AS last_review_date
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id
