-- Distinct non-NULL payers of the H2H invoices of the Moscow days of August 2025.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%')
SELECT DISTINCT payer_id FROM invoice
WHERE created_at >= TIMESTAMP '2025-07-31 21:00:00' AND created_at < TIMESTAMP '2025-08-31 21:00:00'
  AND order_type_id IN (SELECT id FROM h2h) AND payer_id IS NOT NULL
