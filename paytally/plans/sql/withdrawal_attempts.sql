-- Every withdrawal with its payout attempts folded into one row.
WITH a AS (SELECT DISTINCT * EXCLUDE (extra) FROM withdraw_engine WHERE order_id IS NOT NULL),
ids AS (SELECT id FROM withdraw WHERE id IS NOT NULL UNION SELECT order_id FROM a)
SELECT ids.id AS withdrawal_id, ids.id IN (SELECT id FROM withdraw WHERE id IS NOT NULL) AS known,
       count(a.id) AS attempts, count(a.id) FILTER (WHERE a.status_id = 4) AS successes,
       CAST(coalesce(sum(a.amount) FILTER (WHERE a.status_id = 4), 0) AS DECIMAL(28,2)) AS paid_amount,
       count(DISTINCT a.engine_id) AS engines, min(a.created_at) AS first_attempt_at,
       min(a.finished_at) FILTER (WHERE a.status_id = 4) AS paid_at,
       CASE WHEN count(a.id) = 0 THEN 'unsent' WHEN bool_or(a.status_id = 4) THEN 'paid'
            WHEN bool_or(a.status_id = 1) THEN 'pending' ELSE 'failed' END AS outcome
FROM ids LEFT JOIN a ON a.order_id = ids.id GROUP BY ids.id
