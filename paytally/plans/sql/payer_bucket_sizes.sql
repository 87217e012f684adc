-- Payers and history orders per payer-frequency bucket.
WITH h AS (
  SELECT payer_id, count(DISTINCT id) AS n FROM invoice
  WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL GROUP BY payer_id)
SELECT CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3 - 5'
            WHEN n <= 10 THEN '6 - 10' ELSE '10+' END AS cluster,
       CAST(count(*) AS BIGINT) AS payers, CAST(sum(n) AS BIGINT) AS orders
FROM h GROUP BY 1
