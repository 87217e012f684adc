-- Measures of all {order_type} facts by Moscow month, for every value of each dimension and in total.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
hist AS (
  SELECT payer_id, count(DISTINCT id) AS n FROM invoice
  WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL
  GROUP BY payer_id),
facts AS (
  {facts}),
wide AS (
  SELECT CAST(facts.created_at + INTERVAL 3 HOUR AS DATE) AS d,
         coalesce(cur.system_name, '-') AS currency,
         coalesce(CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.binInfo.paymentSystem') END, '-') AS payment_system,
         coalesce(CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.binInfo.bankName') END, '-') AS bank_name,
         coalesce(CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.binInfo.country') END, '-') AS bank_country,
         {cluster} AS cluster,
         coalesce(e.display_name, '-') AS engine,
         coalesce(c.name, '-') AS client_name,
         facts.counted, facts.payer_id, facts.amount,
         (facts.status_id IS NOT DISTINCT FROM {success}) AS ok,
         epoch_us(facts.finished_at) - epoch_us(facts.created_at) AS us
  FROM facts
  LEFT JOIN hist h ON h.payer_id = facts.payer_id
  LEFT JOIN client c ON c.id = facts.client_id
  LEFT JOIN currency_list cur ON cur.id = facts.currency_id
  LEFT JOIN engine e ON e.id = facts.engine_id),
f AS (
  SELECT *, unnest([{'dimension': 'currency', 'value': currency}, {'dimension': 'payment_system', 'value': payment_system},
                    {'dimension': 'bank_name', 'value': bank_name}, {'dimension': 'bank_country', 'value': bank_country},
                    {'dimension': 'cluster', 'value': cluster}, {'dimension': 'engine', 'value': engine},
                    {'dimension': 'client_name', 'value': client_name}, {'dimension': 'total', 'value': NULL}]) AS side
  FROM wide),
g AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, side.dimension AS dimension, side.value AS value,
         CAST(count(counted) AS BIGINT) AS orders_count,
         CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS success_orders_count,
         CAST(count(DISTINCT payer_id) AS BIGINT) AS user_count,
         coalesce(sum(amount), 0) AS a, coalesce(sum(amount) FILTER (WHERE ok), 0) AS sa,
         coalesce(sum(amount) FILTER (WHERE NOT ok), 0) AS ra,
         CAST(sum(us) AS HUGEINT) AS s, count(us) AS n
  FROM f GROUP BY ALL),
r AS (
  SELECT *, abs(s) AS abs_s, CAST(n AS HUGEINT) * 10000 AS den FROM g),
q AS (
  SELECT *, abs_s // den AS quo, abs_s - (abs_s // den) * den AS rem FROM r)
SELECT '{order_type}' AS order_type, month, dimension, value, orders_count, success_orders_count, user_count,
       CAST(a AS DOUBLE) AS amount_sum, CAST(sa AS DOUBLE) AS success_amount_sum,
       CAST(ra AS DOUBLE) AS reject_amount_sum,
       CASE WHEN n = 0 THEN NULL
            ELSE sign(s) * CAST(quo + CASE WHEN 2 * rem > den OR (2 * rem = den AND quo % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0
       END AS avg_close_time
FROM q
