-- Distinct review rows per non-null score.
SELECT review_score, count(*)::BIGINT AS reviews FROM (SELECT DISTINCT * FROM order_reviews)
WHERE review_score IS NOT NULL GROUP BY review_score
