-- Distinct H2H invoices per card token and exact creation instant since 2025-08-01 00:00 UTC.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%')
SELECT CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.cardDetails.pan') END AS pan,
       created_at, CAST(count(DISTINCT id) AS BIGINT) AS orders_count
FROM invoice
WHERE created_at >= TIMESTAMP '2025-08-01 00:00:00' AND order_type_id IN (SELECT id FROM h2h)
GROUP BY 1, 2
