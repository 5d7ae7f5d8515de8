-- Carrier, patient and claim versions of names, street and phone beside the routing fields.
SELECT CAST(created_at AS DATE) AS created_date, pm_sk, cust_id, pat_acct, claim_num, insurance_name,
       content['claim_type'] AS claim_type, content['vx_claim_type'] AS vx_claim_type, content['vx_carrier_lob'] AS vx_carrier_lob,
       content['vx_carrier_insured_state'] AS vx_carrier_insured_state, content['send_fax_number'] AS send_fax_number,
       content['edi_payer_id'] AS edi_payer_id, content['vx_accident_state'] AS vx_accident_state,
       content['vx_date_of_loss'] AS vx_date_of_loss,
       coalesce(content['vx_carrier_insured_first_name'], '') || '|' || coalesce(content['vx_carrier_patient_first_name'], '') || '|' || coalesce(content['patient_firstname'], '') AS first_name,
       coalesce(content['vx_carrier_insured_last_name'], '') || '|' || coalesce(content['vx_carrier_patient_last_name'], '') || '|' || coalesce(content['patient_lastname'], '') AS last_name,
       coalesce(content['vx_carrier_insured_address_1'], '') || '|' || coalesce(content['vx_carrier_patient_address_1'], '') || '|' || coalesce(content['patient_addr1'], '') AS addr1,
       coalesce(content['vx_carrier_insured_phone'], '') || '|' || coalesce(content['vx_carrier_patient_phone'], '') || '|' || coalesce(content['patient_phone'], '') AS phone
FROM pre_billing
