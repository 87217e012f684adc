-- H2H invoices with a known currency and their card token, UTC days of the window.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
inv AS (
  SELECT DISTINCT * FROM invoice
  WHERE created_at >= TIMESTAMP '{lo}' AND created_at < TIMESTAMP '{hi}'
    AND order_type_id IN (SELECT id FROM h2h))
SELECT inv.id AS order_id, inv.amount, inv.payer_id, inv.created_at, inv.status_id,
       inv.engine_id, inv.finished_at, cur.system_name AS currency,
       CASE WHEN json_valid(inv.extra) THEN json_extract_string(inv.extra, '$.cardDetails.pan') END AS pan
FROM inv JOIN currency_list cur ON cur.id = inv.currency_id
