-- Payer-frequency bucket of every payer with history.
WITH h AS (
  SELECT payer_id, CAST(count(DISTINCT id) AS BIGINT) AS orders_count
  FROM invoice
  WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL
  GROUP BY payer_id)
SELECT payer_id, orders_count,
       CASE WHEN orders_count = 1 THEN '1' WHEN orders_count = 2 THEN '2'
            WHEN orders_count <= 5 THEN '3 - 5' WHEN orders_count <= 10 THEN '6 - 10'
            ELSE '10+' END AS cluster
FROM h
