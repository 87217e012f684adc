-- Payers whose frequency bucket counting invoices before 2025-08-01 00:00 Moscow
-- (2025-07-31 21:00 UTC) differs from the bucket counting the whole table.
WITH h AS (
  SELECT payer_id, count(DISTINCT id) AS now_n,
         count(DISTINCT id) FILTER (WHERE created_at < TIMESTAMP '2025-07-31 21:00:00') AS then_n
  FROM invoice
  WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL
  GROUP BY payer_id),
l AS (
  SELECT payer_id,
         CASE WHEN then_n = 0 THEN '-' WHEN then_n = 1 THEN '1' WHEN then_n = 2 THEN '2'
              WHEN then_n <= 5 THEN '3 - 5' WHEN then_n <= 10 THEN '6 - 10' ELSE '10+' END AS cluster_then,
         CASE WHEN now_n = 1 THEN '1' WHEN now_n = 2 THEN '2' WHEN now_n <= 5 THEN '3 - 5'
              WHEN now_n <= 10 THEN '6 - 10' ELSE '10+' END AS cluster_now
  FROM h)
SELECT * FROM l WHERE cluster_then <> cluster_now
