-- Fact reference ids missing from their lookup or withdrawal table.
SELECT 'invoice' AS table_name, 'client_id' AS column_name, client_id AS missing_id, CAST(count(DISTINCT id) AS BIGINT) AS rows
  FROM invoice WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client) GROUP BY 3
UNION ALL SELECT 'invoice', 'engine_id', engine_id, count(DISTINCT id)
  FROM invoice WHERE engine_id IS NOT NULL AND engine_id NOT IN (SELECT id FROM engine) GROUP BY 3
UNION ALL SELECT 'invoice', 'currency_id', currency_id, count(DISTINCT id)
  FROM invoice WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT id FROM currency_list) GROUP BY 3
UNION ALL SELECT 'invoice', 'order_type_id', order_type_id, count(DISTINCT id)
  FROM invoice WHERE order_type_id IS NOT NULL AND order_type_id NOT IN (SELECT id FROM invoice_order_type_list) GROUP BY 3
UNION ALL SELECT 'withdraw_engine', 'client_id', client_id, count(DISTINCT id)
  FROM withdraw_engine WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client) GROUP BY 3
UNION ALL SELECT 'withdraw_engine', 'engine_id', engine_id, count(DISTINCT id)
  FROM withdraw_engine WHERE engine_id IS NOT NULL AND engine_id NOT IN (SELECT id FROM engine) GROUP BY 3
UNION ALL SELECT 'withdraw_engine', 'currency_id', currency_id, count(DISTINCT id)
  FROM withdraw_engine WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT id FROM currency_list) GROUP BY 3
UNION ALL SELECT 'withdraw_engine', 'order_id', order_id, count(DISTINCT id)
  FROM withdraw_engine WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM withdraw) GROUP BY 3
