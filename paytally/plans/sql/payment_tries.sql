-- Tries of a payer at a merchant, cut after a success and after an hour without a further try.
WITH h2h AS (SELECT id FROM invoice_order_type_list WHERE lower(system_name) LIKE '%h2h%'),
facts AS (
  SELECT DISTINCT id, payer_id, client_id, created_at, engine_id, amount, coalesce(status_id = 2, false) AS paid
  FROM invoice WHERE payer_id IS NOT NULL AND order_type_id IN (SELECT id FROM h2h)),
cut AS (
  SELECT *, CASE WHEN lag(id) OVER w IS NULL OR lag(paid) OVER w OR created_at - lag(created_at) OVER w > INTERVAL 1 HOUR
                 THEN 1 ELSE 0 END AS starts
  FROM facts WINDOW w AS (PARTITION BY payer_id, client_id ORDER BY created_at, id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY payer_id, client_id ORDER BY created_at, id) AS k FROM cut)
SELECT arg_min_null(id, struct_pack(t := created_at, id := id)) AS purchase_id, payer_id, client_id, min(created_at) AS started_at,
       count(*) AS attempts, count(DISTINCT engine_id) AS engines,
       arg_min_null(engine_id, struct_pack(t := created_at, id := id)) AS first_engine_id,
       arg_max_null(engine_id, struct_pack(t := created_at, id := id)) AS last_engine_id,
       arg_max_null(paid, struct_pack(t := created_at, id := id)) AS paid,
       CASE WHEN arg_max_null(paid, struct_pack(t := created_at, id := id))
            THEN arg_max_null(amount, struct_pack(t := created_at, id := id)) END AS paid_amount
FROM numbered GROUP BY payer_id, client_id, k
