-- Alerts after closing the rebilled ones, then those of claims on resolved lists.
WITH bd AS (SELECT pm_sk, CAST(max(created_at) AS DATE) AS bill_date FROM billing GROUP BY pm_sk),
ids AS (
  SELECT DISTINCT CAST(regexp_extract(line, '^(\d+)', 1) AS BIGINT) AS pm_sk
  FROM inbox_lines WHERE starts_with(file_name, 'resolved_') AND regexp_matches(line, '^\d+(\W|$)')
), s1 AS (
  SELECT a.* REPLACE (
           CASE WHEN a.processed = FALSE AND a.effective_date <= bd.bill_date THEN TRUE ELSE a.processed END AS processed,
           CASE WHEN a.processed = FALSE AND a.effective_date <= bd.bill_date THEN CAST(bd.bill_date AS TIMESTAMP) ELSE a.processed_at END AS processed_at)
  FROM alerts a LEFT JOIN bd ON bd.pm_sk = a.pm_sk
)
SELECT created_at, cust_id, pat_acct, claim_num, pm_sk, src_sk, charges, claim_type, patient_name, policy_number,
       insurance_name, vx_carrier_lob, work_comp_flag, note, code, effective_date,
       CASE WHEN processed = FALSE AND pm_sk IN (SELECT pm_sk FROM ids) THEN TRUE ELSE processed END AS processed,
       CASE WHEN processed = FALSE AND pm_sk IN (SELECT pm_sk FROM ids) THEN TIMESTAMP '2022-01-21 00:00:00' ELSE processed_at END AS processed_at,
       assigned
FROM s1
