-- The last payin with the card that each payout attempt goes to, up to the attempt's instant.
WITH attempts AS (
  SELECT DISTINCT we.id AS attempt_id, we.order_id, we.created_at,
         nullif(regexp_replace(w.recipient, '[ \t\n\r\v\f]', '', 'g'), '') AS card
  FROM withdraw_engine we LEFT JOIN withdraw w ON w.id = we.order_id
  WHERE we.client_id IN (3960, 3949)),
payins AS (
  SELECT DISTINCT id, payer_id, created_at,
         nullif(regexp_replace(CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.cardDetails.pan') END,
                               '[ \t\n\r\v\f]', '', 'g'), '') AS card
  FROM invoice WHERE payer_id IS NOT NULL),
found AS (
  SELECT a.attempt_id, max_by(struct_pack(id := p.id, payer_id := p.payer_id), struct_pack(t := p.created_at, id := p.id)) AS payin
  FROM attempts a JOIN payins p ON p.card = a.card AND p.created_at <= a.created_at
  GROUP BY a.attempt_id),
history AS (
  SELECT payer_id, count(DISTINCT id) AS n FROM invoice
  WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL GROUP BY payer_id)
SELECT a.attempt_id, a.order_id, f.payin.id AS payin_id, f.payin.payer_id AS payer_id,
       CASE WHEN h.n IS NULL THEN '-' WHEN h.n = 1 THEN '1' WHEN h.n = 2 THEN '2' WHEN h.n <= 5 THEN '3 - 5'
            WHEN h.n <= 10 THEN '6 - 10' ELSE '10+' END AS cluster
FROM attempts a LEFT JOIN found f ON f.attempt_id = a.attempt_id LEFT JOIN history h ON h.payer_id = f.payin.payer_id
