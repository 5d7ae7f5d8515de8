-- Claims routed by carrier and insured state: the national carrier first, the current state key before the legacy one.
WITH matches AS (
  SELECT p.pm_sk, l.carrier, k.state_key, l.state, l.fax, l.carrier = 'GRANITE' AS national
  FROM pre_billing p CROSS JOIN (VALUES ('vx_carrier_insured_state'), ('cms_7_insured_state')) k(state_key)
  JOIN lookups l ON l.kind = 'state_fax' AND contains(upper(p.insurance_name), upper(l.carrier)) AND p.content[k.state_key] = l.state
  WHERE p.data_modified = FALSE AND p.status IN ('W', 'PB', 'E')
    AND (l.carrier <> 'GRANITE' OR k.state_key = 'cms_7_insured_state' OR (p.created_at > TIMESTAMP '2019-01-01' AND p.content['edi_payer_id'] IS NULL))
)
SELECT pm_sk, carrier, state_key, state, fax AS send_fax_number FROM matches
QUALIFY row_number() OVER (PARTITION BY pm_sk ORDER BY national DESC, carrier, state_key DESC) = 1
