-- Payment-summary keys stored more than once, and whether all copies agree on every measure.
SELECT granularity, order_type, date_start, date_end, currency, payment_system, bank_name, bank_country,
       cluster, engine, client_name, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (orders_count, success_orders_count, user_count, amount_sum, success_amount_sum,
                       reject_amount_sum, CASE WHEN isnan(avg_close_time) THEN 'NaN' ELSE CAST(avg_close_time AS VARCHAR) END)) = 1
         AS identical
FROM payment_summary
GROUP BY granularity, order_type, date_start, date_end, currency, payment_system, bank_name, bank_country,
         cluster, engine, client_name
HAVING count(*) >= 2
