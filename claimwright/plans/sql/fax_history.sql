-- The 20 most recently used faxes of GRANITE carriers, with use counts.
WITH b AS (
  SELECT *, CASE WHEN length(replace(fax, '-', '')) > 10 THEN right(replace(fax, '-', ''), 10) ELSE replace(fax, '-', '') END AS nf
  FROM billing WHERE regexp_matches(insurance_name, 'GRANITE', 'i') AND coalesce(fax, '') <> ''
), g AS (
  SELECT nf, insurance_name, claim_type, max(created_at) AS last_billed, count(*) AS uses FROM b GROUP BY ALL
)
SELECT last_billed, left(nf, 3) || '-' || substr(nf, 4, 3) || '-' || right(nf, 4) AS fax, insurance_name, claim_type, uses
FROM g
ORDER BY last_billed DESC, uses DESC, fax, insurance_name, claim_type, nf
LIMIT 20
