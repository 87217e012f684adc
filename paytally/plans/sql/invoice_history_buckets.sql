-- Windowed H2H invoices (Moscow days of August 2025) with their payer's history count and bucket.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
inv AS (
  SELECT DISTINCT id, payer_id FROM invoice
  WHERE created_at >= TIMESTAMP '2025-07-31 21:00:00' AND created_at < TIMESTAMP '2025-08-31 21:00:00'
    AND order_type_id IN (SELECT id FROM h2h)),
h AS (
  SELECT payer_id, CAST(count(DISTINCT id) AS BIGINT) AS n FROM invoice
  WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL GROUP BY payer_id)
SELECT inv.id AS order_id, inv.payer_id, h.n AS orders_count,
       CASE WHEN h.n IS NULL THEN '-' WHEN h.n = 1 THEN '1' WHEN h.n = 2 THEN '2'
            WHEN h.n <= 5 THEN '3 - 5' WHEN h.n <= 10 THEN '6 - 10' ELSE '10+' END AS cluster
FROM inv LEFT JOIN h ON h.payer_id = inv.payer_id
