-- Rows per Moscow day of the invoice and payout extracts of August 2025, and invoices without payer history.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
inv AS (
  SELECT DISTINCT id, payer_id, created_at FROM invoice
  WHERE created_at >= TIMESTAMP '2025-07-31 21:00:00' AND created_at < TIMESTAMP '2025-08-31 21:00:00'
    AND order_type_id IN (SELECT id FROM h2h)),
h AS (
  SELECT payer_id FROM invoice
  WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL GROUP BY payer_id),
we AS (
  SELECT DISTINCT id, created_at FROM withdraw_engine
  WHERE created_at >= TIMESTAMP '2025-07-31 21:00:00' AND created_at < TIMESTAMP '2025-08-31 21:00:00'
    AND client_id IN (3960, 3949))
SELECT 'invoice' AS order_type, CAST(inv.created_at + INTERVAL 3 HOUR AS DATE) AS processing_date,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE h.payer_id IS NULL) AS BIGINT) AS rows_without_history
FROM inv LEFT JOIN h ON h.payer_id = inv.payer_id GROUP BY 1, 2
UNION ALL
SELECT 'payout', CAST(created_at + INTERVAL 3 HOUR AS DATE), CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT)
FROM we GROUP BY 1, 2
