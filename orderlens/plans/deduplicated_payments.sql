-- First payment request per idempotency key with its charge.
WITH f AS (SELECT DISTINCT event_id, ts, idempotency_key, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM api_requests
           WHERE method = 'POST' AND route = '/process-payment' AND idempotency_key IS NOT NULL
           QUALIFY dense_rank() OVER (PARTITION BY idempotency_key ORDER BY ts, event_id) = 1),
c AS (SELECT idempotency_key, event_id, ts, TRY_CAST(j ->> 'amount' AS DECIMAL(18, 2)) AS amount, j ->> 'currency' AS currency FROM f)
SELECT *, 'Charged ' || regexp_replace(regexp_replace(amount::VARCHAR, '0+$', ''), '\.$', '') || ' ' || currency AS response FROM c
