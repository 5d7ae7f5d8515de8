-- Claims pending billing routed by carrier and claim-number prefix.
SELECT pm_sk, carrier, prefix AS claim_prefix, fax AS send_fax_number
FROM pre_billing p JOIN lookups l ON l.kind = 'prefix_fax' AND contains(upper(p.insurance_name), upper(l.carrier)) AND starts_with(p.claim_num, l.prefix)
WHERE p.data_modified = FALSE AND p.status = 'PB'
QUALIFY row_number() OVER (PARTITION BY pm_sk ORDER BY carrier, prefix) = 1
