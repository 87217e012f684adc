-- Card-issuer fields, card token and a well-formedness flag of every distinct invoice id.
WITH inv AS (SELECT DISTINCT id, extra FROM invoice)
SELECT id,
       CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.binInfo.bankName') END AS bank_name,
       CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.binInfo.paymentSystem') END AS payment_system,
       CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.binInfo.country') END AS bank_country,
       CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.cardDetails.pan') END AS pan,
       coalesce(json_valid(extra), false) AS json_ok
FROM inv
