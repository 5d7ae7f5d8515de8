-- Claim payloads masked for export: identity keys dropped, payer keys fixed, lines collapsed to line 1.
SELECT pm_sk, map_concat(
    map_from_entries(list_transform(
      list_filter(map_entries(content), lambda e:
        e.key NOT IN ('patient_ssn', 'patient_dob', 'vx_carrier_patient_dob', 'vx_carrier_patient_birth_year',
                      'edi_payer_id', 'vx_carrier_name', 'vx_carrier_address_1', 'vx_carrier_address_2',
                      'vx_carrier_city', 'vx_carrier_state', 'vx_carrier_zip', 'vx_carrier_phone',
                      'LX01_charge', 'LX01_procedure_code', 'LX001_charge', 'LX001_procedure_code')
        AND (NOT starts_with(e.key, 'LX') OR starts_with(e.key, 'LX01_')
             OR (starts_with(e.key, 'LX001_') AND NOT map_contains(content, 'LX01_' || substr(e.key, 7))))),
      lambda e: {'key': CASE WHEN starts_with(e.key, 'LX001_') THEN 'LX01_' || substr(e.key, 7) ELSE e.key END, 'value': e.value})),
    MAP {'edi_payer_id': '12345', 'vx_carrier_name': 'MASKED PAYER', 'vx_carrier_address_1': '1 PLACEHOLDER RD',
         'vx_carrier_address_2': '', 'vx_carrier_city': 'NOWHERE', 'vx_carrier_state': 'GA', 'vx_carrier_zip': '00000',
         'vx_carrier_phone': '0000000000', 'LX01_procedure_code': '99285'},
    CASE WHEN map_contains(content, 'total_charges') THEN MAP {'LX01_charge': content['total_charges']}
         ELSE CAST(MAP {} AS MAP(VARCHAR, VARCHAR)) END) AS content
FROM pre_billing
