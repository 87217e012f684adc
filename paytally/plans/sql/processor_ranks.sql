-- Processors by the lower end of the 95 % interval of their success rate.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
facts AS (
  SELECT DISTINCT i.id, i.engine_id, i.status_id, coalesce(c.system_name, '-') AS currency,
         coalesce(CASE WHEN json_valid(i.extra) THEN json_extract_string(i.extra, '$.binInfo.paymentSystem') END, '-') AS payment_system,
         coalesce(CASE WHEN json_valid(i.extra) THEN json_extract_string(i.extra, '$.binInfo.bankName') END, '-') AS bank_name
  FROM invoice i LEFT JOIN currency_list c ON c.id = i.currency_id
  WHERE i.engine_id IS NOT NULL AND i.order_type_id IN (SELECT id FROM h2h)),
counts AS (
  SELECT currency, payment_system, bank_name, engine_id, count(*) AS n, count(*) FILTER (status_id = 2) AS ok
  FROM facts GROUP BY ALL),
scores AS (
  SELECT *, CASE WHEN ok = 0 THEN 0.0 ELSE round((ok / n + 3.8416 / (2 * n) - 1.96 * sqrt((ok / n) * (1 - ok / n) / n
            + 3.8416 / (4.0 * n * n))) / (1 + 3.8416 / n), 6) END AS score
  FROM counts)
SELECT currency, payment_system, bank_name, engine_id, n AS orders_count, ok AS success_orders_count, score,
       row_number() OVER (PARTITION BY currency, payment_system, bank_name ORDER BY score DESC, engine_id) AS position
FROM scores
