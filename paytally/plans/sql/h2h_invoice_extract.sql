-- H2H invoices of the Moscow days 2025-08-01..2025-08-31 (UTC+3), one row per id,
-- with lookup names and card-issuer fields; timestamps shown in Moscow time.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
inv AS (
  SELECT DISTINCT * FROM invoice
  WHERE created_at >= TIMESTAMP '{lo}' AND created_at < TIMESTAMP '{hi}'
    AND order_type_id IN (SELECT id FROM h2h))
SELECT inv.id AS order_id, inv.amount, inv.payer_id, inv.payer_ip,
       inv.created_at + INTERVAL 3 HOUR AS created_at,
       inv.finished_at + INTERVAL 3 HOUR AS finished_at,
       inv.client_id, inv.status_id, inv.engine_id,
       c.name AS client_name, cur.system_name AS currency, e.display_name AS engine,
       CASE WHEN json_valid(inv.extra) THEN json_extract_string(inv.extra, '$.binInfo.bankName') END AS bank_name,
       CASE WHEN json_valid(inv.extra) THEN json_extract_string(inv.extra, '$.binInfo.paymentSystem') END AS payment_system,
       CASE WHEN json_valid(inv.extra) THEN json_extract_string(inv.extra, '$.binInfo.country') END AS bank_country,
       CAST(inv.created_at + INTERVAL 3 HOUR AS DATE) AS processing_date
FROM inv
LEFT JOIN client c ON c.id = inv.client_id
LEFT JOIN currency_list cur ON cur.id = inv.currency_id
LEFT JOIN engine e ON e.id = inv.engine_id
