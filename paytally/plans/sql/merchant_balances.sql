-- Money in, money out and running balance of each merchant by Moscow day and currency.
WITH facts AS (
  SELECT DISTINCT 'in' AS side, id, client_id, currency_id, created_at, amount FROM invoice WHERE status_id = 2
  UNION ALL
  SELECT DISTINCT 'out', id, client_id, currency_id, created_at, amount FROM withdraw_engine WHERE status_id = 4),
days AS (
  SELECT client_id, currency_id, CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day,
         coalesce(sum(amount) FILTER (WHERE side = 'in'), 0) AS amount_in,
         coalesce(sum(amount) FILTER (WHERE side = 'out'), 0) AS amount_out
  FROM facts GROUP BY ALL)
SELECT d.client_id, d.currency_id, d.day, c.name AS client_name, cur.system_name AS currency,
       CAST(amount_in AS DECIMAL(28,2)) AS amount_in, CAST(amount_out AS DECIMAL(28,2)) AS amount_out,
       CAST((SELECT sum(e.amount_in - e.amount_out) FROM days e
             WHERE e.client_id IS NOT DISTINCT FROM d.client_id AND e.currency_id IS NOT DISTINCT FROM d.currency_id
               AND e.day <= d.day) AS DECIMAL(38,2)) AS balance
FROM days d LEFT JOIN client c ON c.id = d.client_id LEFT JOIN currency_list cur ON cur.id = d.currency_id
