-- Per Moscow day and processor: H2H invoices of August 2025, successes, success rate
-- rounded half to even to 4 decimals, mean seconds to close rounded half to even to 2.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
inv AS (
  SELECT DISTINCT * FROM invoice
  WHERE created_at >= TIMESTAMP '2025-07-31 21:00:00' AND created_at < TIMESTAMP '2025-08-31 21:00:00'
    AND order_type_id IN (SELECT id FROM h2h)),
g AS (
  SELECT CAST(inv.created_at + INTERVAL 3 HOUR AS DATE) AS date, inv.engine_id, e.display_name AS engine,
         CAST(count(*) AS BIGINT) AS orders_count,
         CAST(count(*) FILTER (WHERE inv.status_id IS NOT DISTINCT FROM 2) AS BIGINT) AS success_orders_count,
         CAST(sum(epoch_us(finished_at) - epoch_us(created_at)) AS HUGEINT) AS s,
         count(epoch_us(finished_at) - epoch_us(created_at)) AS n
  FROM inv LEFT JOIN engine e ON e.id = inv.engine_id
  GROUP BY ALL)
SELECT date, engine_id, engine, orders_count, success_orders_count,
       CAST(round_even(success_orders_count * 10000.0 / orders_count, 0) / 10000.0 AS DOUBLE) AS success_rate,
       CASE WHEN n = 0 THEN NULL ELSE
         sign(s) * CAST(abs(s) // (n * 10000) + CASE WHEN 2 * (abs(s) - abs(s) // (n * 10000) * (n * 10000)) > n * 10000
              OR (2 * (abs(s) - abs(s) // (n * 10000) * (n * 10000)) = n * 10000 AND (abs(s) // (n * 10000)) % 2 = 1)
              THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END AS avg_close_time
FROM g
