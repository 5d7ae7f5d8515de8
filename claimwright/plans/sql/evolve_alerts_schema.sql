-- Alerts in the new column layout with two typed empty columns added.
SELECT pm_sk, src_sk, cust_id, pat_acct, claim_num, claim_type, note, code, assigned, effective_date, processed,
       processed_at, created_at, charges, patient_name, policy_number, insurance_name, vx_carrier_lob, work_comp_flag,
       CAST(NULL AS VARCHAR) AS vx_carrier_claim_number, CAST(NULL AS VARCHAR) AS vx_accident_state
FROM alerts
