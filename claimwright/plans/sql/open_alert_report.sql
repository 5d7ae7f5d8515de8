-- One owner's open alerts of the last 365 days with per-note open shares and bill aging.
WITH bd AS (SELECT pm_sk, CAST(max(created_at) AS DATE) AS bill_date FROM billing GROUP BY pm_sk),
base AS (
  SELECT a.*, bd.bill_date
  FROM alerts a LEFT JOIN bd ON a.pm_sk = bd.pm_sk
  WHERE DATE '2022-01-21' - a.effective_date < 365
),
shared AS (
  SELECT *,
         count(*) FILTER (WHERE processed = FALSE) OVER (PARTITION BY note) AS n_open,
         count(*) OVER (PARTITION BY note) AS n_all
  FROM base
)
SELECT effective_date, pm_sk, src_sk, cust_id, pat_acct, claim_num,
       '$' || format('{:,d}', CAST(round(charges) AS BIGINT)) AS charges,
       policy_number, claim_type, insurance_name, patient_name, vx_carrier_lob,
       CASE WHEN work_comp_flag = 'Y' THEN 'T' ELSE 'F' END AS work_comp_flag,
       note AS response, code, 'N' AS processed,
       CASE WHEN processed = FALSE THEN n_open || ' of ' || n_all END AS not_done,
       CAST(processed_at AS DATE) AS processed_at, assigned, bill_date,
       CASE WHEN effective_date > bill_date THEN 'N' ELSE 'Y' END AS bill_sent_after,
       CASE WHEN processed = FALSE THEN CAST(DATE '2022-01-21' - bill_date AS INTEGER) END AS aging
FROM shared
WHERE regexp_matches(assigned, 'intake east', 'i') AND processed IS NOT TRUE
