-- Verified addresses one typing error away from an address on a claim.
WITH parts AS (
  SELECT pm_sk, prefix, [content[prefix || '_addr1'], content[prefix || '_city'], content[prefix || '_state']] AS p,
         substr(regexp_replace(content[prefix || '_zip'], '[^0-9]', '', 'g'), 1, 5) AS zip
  FROM pre_billing, (VALUES ('patient'), ('facility'), ('pay_to')) AS v(prefix)
), clean AS (
  SELECT pm_sk, prefix, [trim(regexp_replace(upper(x), '\s+', ' ', 'g')) FOR x IN p] AS p, zip FROM parts
), claims AS (
  SELECT pm_sk, prefix, p[1] || '|' || p[2] || '|' || p[3] || '|' || zip AS address
  FROM clean WHERE p[1] <> '' AND p[2] <> '' AND p[3] <> '' AND zip <> ''
), verified AS (
  SELECT zip9, trim(regexp_replace(upper(addr1), '\s+', ' ', 'g')) || '|' || trim(regexp_replace(upper(city), '\s+', ' ', 'g')) || '|' || trim(upper(state)) || '|' || zip5 AS suggestion
  FROM address_ref
), found AS (
  SELECT a.address, v.suggestion
  FROM (SELECT DISTINCT address FROM claims WHERE address NOT IN (SELECT suggestion FROM verified)) a
  JOIN (SELECT DISTINCT suggestion FROM verified) v
    ON abs(length(a.address) - length(v.suggestion)) <= 1
   AND (substr(a.address, 1, 8) = substr(v.suggestion, 1, 8) OR right(a.address, 8) = right(v.suggestion, 8))
   AND levenshtein(a.address, v.suggestion) = 1
)
SELECT c.pm_sk, c.prefix, v.zip9, c.address, v.suggestion
FROM found f JOIN claims c ON c.address = f.address JOIN verified v ON v.suggestion = f.suggestion
