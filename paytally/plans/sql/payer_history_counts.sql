-- Distinct invoices per payer since 2025-04-01 00:00 Moscow (2025-03-31 21:00 UTC), whole table.
SELECT payer_id, CAST(count(DISTINCT id) AS BIGINT) AS orders_count
FROM invoice
WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL
GROUP BY payer_id
