-- Stored daily invoice rows lying wholly inside 2025-07-24..2025-08-24, NaN read as NULL.
SELECT date_start, date_end, currency, payment_system, bank_name, bank_country, cluster, engine,
       client_name, orders_count, success_orders_count, user_count, amount_sum, success_amount_sum,
       reject_amount_sum, CASE WHEN isnan(avg_close_time) THEN NULL ELSE avg_close_time END AS avg_close_time,
       granularity, order_type
FROM payment_summary
WHERE granularity = 'D' AND order_type = 'invoice'
  AND date_start >= DATE '2025-07-24' AND date_end <= DATE '2025-08-24'
