-- Stored payin card rows dated 2025-07-24..2025-08-24, NaN read as NULL.
SELECT date, pan, currency, orders_count, success_orders_count, amount_sum, success_amount_sum,
       reject_amount_sum, CASE WHEN isnan(avg_close_time) THEN NULL ELSE avg_close_time END AS avg_close_time,
       order_type
FROM card_summary
WHERE order_type = 'payin' AND date BETWEEN DATE '2025-07-24' AND DATE '2025-08-24'
