-- Card summary of {order_type} facts of the UTC days [{lo}, {hi}): one row per
-- day, card token and currency; facts without a token are dropped.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
facts AS (
  {facts}),
f AS (
  SELECT CAST(created_at AS DATE) AS date, pan, currency, counted, amount,
         (status_id IS NOT DISTINCT FROM {success}) AS ok,
         epoch_us(finished_at) - epoch_us(created_at) AS us
  FROM facts WHERE pan IS NOT NULL),
g AS (
  SELECT date, pan, currency,
         CAST(count(counted) AS BIGINT) AS orders_count,
         CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS success_orders_count,
         coalesce(sum(amount), 0) AS a, coalesce(sum(amount) FILTER (WHERE ok), 0) AS sa,
         coalesce(sum(amount) FILTER (WHERE NOT ok), 0) AS ra,
         CAST(sum(us) AS HUGEINT) AS s, count(us) AS n
  FROM f GROUP BY ALL),
q AS (
  SELECT *, abs(s) // (CAST(n AS HUGEINT) * 10000) AS quo,
         abs(s) - (abs(s) // (CAST(n AS HUGEINT) * 10000)) * (CAST(n AS HUGEINT) * 10000) AS rem,
         CAST(n AS HUGEINT) * 10000 AS den FROM g)
SELECT date, pan, currency, orders_count, success_orders_count,
       CAST(a AS DOUBLE) AS amount_sum, CAST(sa AS DOUBLE) AS success_amount_sum,
       CAST(ra AS DOUBLE) AS reject_amount_sum,
       CASE WHEN n = 0 THEN NULL
            ELSE sign(s) * CAST(quo + CASE WHEN 2 * rem > den OR (2 * rem = den AND quo % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0
       END AS avg_close_time,
       '{order_type}' AS order_type
FROM q
