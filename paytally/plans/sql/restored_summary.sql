-- Rows of the warehouse's copy whose counts are whole 64-bit numbers, in the stored summary's types.
SELECT date_start, date_end, currency, payment_system, bank_name, bank_country, cluster, engine, client_name,
       TRY_CAST(orders_count AS BIGINT) AS orders_count, TRY_CAST(success_orders_count AS BIGINT) AS success_orders_count,
       TRY_CAST(user_count AS BIGINT) AS user_count, CAST(amount_sum AS DOUBLE) AS amount_sum,
       CAST(success_amount_sum AS DOUBLE) AS success_amount_sum, CAST(reject_amount_sum AS DOUBLE) AS reject_amount_sum,
       CASE WHEN NOT isnan(avg_close_time) THEN avg_close_time END AS avg_close_time, granularity, order_type
FROM warehouse_payments
WHERE TRY_CAST(orders_count AS BIGINT) = orders_count
  AND (success_orders_count IS NULL OR coalesce(TRY_CAST(success_orders_count AS BIGINT) = success_orders_count, false))
  AND (user_count IS NULL OR coalesce(TRY_CAST(user_count AS BIGINT) = user_count, false))
