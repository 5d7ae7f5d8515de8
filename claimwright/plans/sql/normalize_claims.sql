-- Payloads with the fax number reduced to digits and diagnosis descriptions upper-cased and stripped.
SELECT pm_sk,
       map_from_entries(list_transform(map_entries(content), lambda e: {
         'key': e.key,
         'value': CASE WHEN e.key = 'send_fax_number' THEN regexp_replace(e.value, '\D', '', 'g')
                       WHEN e.key = 'dx_code_desc' THEN regexp_replace(upper(e.value), '^\s+|\s+$', '', 'g')
                       ELSE e.value END})) AS content
FROM pre_billing
