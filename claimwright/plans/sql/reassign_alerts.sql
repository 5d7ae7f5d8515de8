-- Alerts after two owner changes that apply only where the current owner matches.
SELECT created_at, cust_id, pat_acct, claim_num, pm_sk, src_sk, charges, claim_type, patient_name,
       policy_number, insurance_name, vx_carrier_lob, work_comp_flag,
       CASE WHEN code = '277-A7:0' AND assigned = 'Intake West' THEN 'A7:97 - patient eligibility not found' ELSE note END AS note,
       CASE WHEN code = '277-A7:0' AND assigned = 'Intake West' THEN '277-A7:97' ELSE code END AS code,
       effective_date, processed, processed_at,
       CASE WHEN code = '277-A3:21' AND assigned = 'Intake East' THEN 'Carrier Liaison'
            WHEN code = '277-A7:0' AND assigned = 'Intake West' THEN 'Recovery Desk'
            ELSE assigned END AS assigned
FROM alerts
