-- Stored rows breaking each writer invariant, over both summaries where the check applies.
WITH p AS (SELECT * FROM payment_summary), c AS (SELECT * FROM card_summary)
SELECT 'success_gt_orders' AS "check",
       CAST((SELECT count(*) FROM p WHERE success_orders_count > orders_count)
          + (SELECT count(*) FROM c WHERE success_orders_count > orders_count) AS BIGINT) AS violations
UNION ALL SELECT 'users_gt_orders', (SELECT count(*) FROM p WHERE user_count > orders_count)
UNION ALL SELECT 'split_mismatch',
       (SELECT count(*) FROM p WHERE abs(success_amount_sum + reject_amount_sum - amount_sum) > 0.01)
     + (SELECT count(*) FROM c WHERE abs(success_amount_sum + reject_amount_sum - amount_sum) > 0.01)
UNION ALL SELECT 'nan_average',
       (SELECT count(*) FROM p WHERE isnan(avg_close_time)) + (SELECT count(*) FROM c WHERE isnan(avg_close_time))
UNION ALL SELECT 'payout_with_users',
       (SELECT count(*) FROM p WHERE order_type = 'payout' AND (user_count <> 0 OR cluster IS DISTINCT FROM '-'))
UNION ALL SELECT 'bad_bucket',
       (SELECT count(*) FROM p WHERE (granularity = 'D' AND date_end <> date_start)
          OR (granularity = 'W' AND (isodow(date_start) <> 1 OR date_end <> date_start + 6))
          OR (granularity = 'M' AND (day(date_start) <> 1 OR date_end <> last_day(date_start))))
