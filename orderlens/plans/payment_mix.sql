-- Payment records per defined payment type.
SELECT payment_type, count(*)::BIGINT AS records FROM order_payments
WHERE payment_type IS NOT NULL AND payment_type <> 'not_defined' GROUP BY payment_type
