-- Payout attempts of merchants 3960 and 3949 in the Moscow days of the window, one row per id.
WITH we AS (
  SELECT DISTINCT * FROM withdraw_engine
  WHERE created_at >= TIMESTAMP '{lo}' AND created_at < TIMESTAMP '{hi}'
    AND client_id IN (3960, 3949))
SELECT we.id AS attempt_id, we.order_id, we.amount,
       we.created_at + INTERVAL 3 HOUR AS created_at,
       we.finished_at + INTERVAL 3 HOUR AS finished_at,
       we.client_id, we.status_id, we.engine_id,
       c.name AS client_name, cur.system_name AS currency, e.display_name AS engine,
       CASE WHEN json_valid(we.extra) THEN json_extract_string(we.extra, '$.binInfo.bankName') END AS bank_name,
       CASE WHEN json_valid(we.extra) THEN json_extract_string(we.extra, '$.binInfo.paymentSystem') END AS payment_system,
       CASE WHEN json_valid(we.extra) THEN json_extract_string(we.extra, '$.binInfo.country') END AS bank_country,
       CAST(we.created_at + INTERVAL 3 HOUR AS DATE) AS processing_date
FROM we
LEFT JOIN client c ON c.id = we.client_id
LEFT JOIN currency_list cur ON cur.id = we.currency_id
LEFT JOIN engine e ON e.id = we.engine_id
