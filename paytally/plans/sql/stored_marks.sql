-- Latest stored date of every slice of both summary tables.
SELECT 'payments' AS target, granularity, order_type, max(date_end) AS max_date
FROM payment_summary GROUP BY granularity, order_type
UNION ALL
SELECT 'cards', CAST(NULL AS VARCHAR), order_type, max(date) FROM card_summary GROUP BY order_type
