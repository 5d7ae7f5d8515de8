-- Claims routed to the first matching carrier that uses one fax for both parties.
WITH c AS (
  SELECT * FROM carriers
  WHERE fp_fax IS NOT NULL AND tp_fax IS NOT NULL AND fp_fax = tp_fax AND NOT regexp_matches(insurance_name, 'ATLAS|BEACON')
), claims AS (
  SELECT * FROM pre_billing WHERE data_modified = FALSE AND status IN ('W', 'PB', 'E') AND created_at > TIMESTAMP '2019-07-01 00:00:00'
), m AS (
  SELECT p.pm_sk, c.insurance_name AS carrier, regexp_replace(c.fp_fax, '^\s+|\s+$', '', 'g') AS fax,
         row_number() OVER (PARTITION BY p.pm_sk ORDER BY c.insurance_name, c.fp_fax, c.tp_fax) AS rn
  FROM claims p JOIN c ON regexp_matches(p.insurance_name, regexp_replace(c.insurance_name, '^\s+|\s+$', '', 'g'), 'i')
)
SELECT pm_sk, carrier, fax AS send_fax_number FROM m WHERE rn = 1
