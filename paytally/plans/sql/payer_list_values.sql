-- Every payer-list value with its parsed id: trimmed text of an optional minus and digits that fits 64 bits.
SELECT payer_id AS raw,
       CASE WHEN regexp_matches(regexp_replace(payer_id, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$')
            THEN TRY_CAST(regexp_replace(payer_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS payer_id,
       coalesce(regexp_matches(regexp_replace(payer_id, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$')
                AND TRY_CAST(regexp_replace(payer_id, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL, false) AS valid
FROM payer_list
