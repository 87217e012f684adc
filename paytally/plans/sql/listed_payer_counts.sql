-- Invoice counts strictly after 2025-04-01 00:00 Moscow for the valid payers of the list.
WITH listed AS (
  SELECT DISTINCT TRY_CAST(regexp_replace(payer_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS payer_id
  FROM payer_list
  WHERE regexp_matches(regexp_replace(payer_id, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$'))
SELECT i.payer_id, CAST(count(DISTINCT i.id) AS BIGINT) AS orders_count
FROM invoice i JOIN listed l ON l.payer_id = i.payer_id
WHERE i.created_at > TIMESTAMP '2025-03-31 21:00:00'
GROUP BY i.payer_id
