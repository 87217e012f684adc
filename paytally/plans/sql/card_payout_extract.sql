-- Payout attempts of merchants 3960 and 3949 with a known currency; the card is the
-- recipient of the attempt's withdrawal. UTC days of the window.
WITH we AS (
  SELECT DISTINCT id, order_id, amount, created_at, client_id, status_id, finished_at, currency_id
  FROM withdraw_engine
  WHERE created_at >= TIMESTAMP '{lo}' AND created_at < TIMESTAMP '{hi}'
    AND client_id IN (3960, 3949))
SELECT we.id AS attempt_id, we.order_id, we.amount, we.created_at, we.client_id, we.status_id,
       we.finished_at, cur.system_name AS currency, w.recipient AS pan
FROM we JOIN currency_list cur ON cur.id = we.currency_id
LEFT JOIN withdraw w ON w.id = we.order_id
