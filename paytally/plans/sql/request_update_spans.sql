-- Update window of each requested run from its slice's stored high-water mark.
WITH pm AS (SELECT granularity, order_type, max(date_end) AS h FROM payment_summary GROUP BY ALL),
cm AS (SELECT order_type, max(date) AS h FROM card_summary GROUP BY ALL),
r AS (
  SELECT r.request_id, r.job, r.granularity,
         CASE WHEN r.job = 'summary' THEN pm.h WHEN r.job = 'card' THEN cm.h END AS h,
         CASE WHEN r.job = 'card' THEN 'D' ELSE r.granularity END AS g
  FROM load_requests r
  LEFT JOIN pm ON r.job = 'summary' AND pm.granularity = r.granularity AND pm.order_type = r.order_type
  LEFT JOIN cm ON r.job = 'card' AND cm.order_type = r.order_type),
w AS (
  SELECT request_id, h,
         CASE WHEN g = 'D' THEN CAST(h - INTERVAL 1 MONTH AS DATE)
              WHEN g = 'W' THEN CAST(date_trunc('week', h - 30) AS DATE)
              WHEN g = 'M' THEN CAST(date_trunc('month', h) AS DATE) END AS window_start,
         CASE WHEN g IN ('D', 'W') THEN h WHEN g = 'M' THEN last_day(h) END AS window_end
  FROM r)
SELECT request_id,
       CASE WHEN window_start IS NOT NULL THEN h END AS h,
       CASE WHEN h IS NOT NULL THEN window_start END AS window_start,
       CASE WHEN h IS NOT NULL AND window_start IS NOT NULL THEN window_end END AS window_end
FROM w
