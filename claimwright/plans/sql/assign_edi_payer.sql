-- Payer ids for professional WC claims: the last entry that fits the carrier's name.
WITH wc AS (
  SELECT * FROM pre_billing
  WHERE content['claim_type'] = '837P'
    AND coalesce(upper(regexp_replace(content['vx_carrier_lob'], '^\s+|\s+$', '', 'g')) = 'WC'
                 OR starts_with(upper(regexp_replace(content['vx_carrier_lob'], '^\s+|\s+$', '', 'g')), 'WORKERS COMP')
                 OR content['work_comp_flag'] = 'Y', FALSE)
)
SELECT pm_sk, carrier, edi_payer_id
FROM wc JOIN lookups l ON l.kind = 'edi_payer' AND CASE WHEN whole_name THEN insurance_name = carrier ELSE contains(upper(insurance_name), upper(carrier)) END
QUALIFY row_number() OVER (PARTITION BY pm_sk ORDER BY l.entry_no DESC) = 1
