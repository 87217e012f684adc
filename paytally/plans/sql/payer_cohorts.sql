-- Of the payers whose first order fell in a Moscow month, those who ordered in each later month.
WITH orders AS (
  SELECT DISTINCT payer_id, id, CAST(date_trunc('month', created_at + INTERVAL 3 HOUR) AS DATE) AS m
  FROM invoice WHERE created_at >= TIMESTAMP '2025-03-31 21:00:00' AND payer_id IS NOT NULL),
firsts AS (SELECT payer_id, min(m) AS cohort FROM orders GROUP BY payer_id),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT f.cohort AS cohort_month, o.m AS active_month,
       CAST(date_diff('month', f.cohort, o.m) AS INTEGER) AS months_since, any_value(s.n) AS cohort_size,
       count(DISTINCT o.payer_id) AS payers, count(*) AS orders_count,
       count(DISTINCT o.payer_id) / any_value(s.n) AS retention
FROM orders o JOIN firsts f USING (payer_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, o.m
