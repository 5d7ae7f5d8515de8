-- New alerts of the 2022-01-21 feed, filled from each claim's latest bill.
WITH parsed AS (
  WITH f AS (
    SELECT file_name, line_no, line, regexp_matches(line, '^\s+\d{7}') AS is_detail
    FROM inbox_lines WHERE starts_with(file_name, 'alerts_')
  ),
  h AS (
    SELECT *, last_value(CASE WHEN NOT is_detail THEN regexp_replace(line, '^\s+|\s+$', '', 'g') END IGNORE NULLS)
                OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS assigned
    FROM f
  ),
  d AS (
    SELECT file_name, line_no, assigned,
           string_split(split_part(line, '-', 1), ',') AS ids,
           regexp_replace(regexp_replace(replace(substr(line, instr(line, '-') + 1), '-', ''), '^\s+|\s+$', '', 'g'),
                          '\s+>\s+', ' - ', 'g') AS note
    FROM h WHERE is_detail
  )
  SELECT file_name, line_no, CAST(strptime(regexp_extract(file_name, '(\d+)', 1), '%Y%m%d') AS DATE) AS feed_date,
         assigned,
         TRY_CAST(trim(ids[1]) AS BIGINT) AS pm_sk, TRY_CAST(trim(ids[2]) AS BIGINT) AS src_sk, trim(ids[3]) AS pat_acct,
         note,
         CASE WHEN contains(note, ' -') THEN '277-' || regexp_extract(note, '^(.*) -', 1) END AS code
  FROM d
), latest AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY pm_sk ORDER BY created_at DESC, bill_sent_at DESC, src_sk DESC) AS rn
    FROM billing b) WHERE rn = 1
), fresh AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY pm_sk, src_sk, pat_acct, note, code ORDER BY file_name, line_no) AS k
    FROM parsed p WHERE feed_date = DATE '2022-01-21') f
  WHERE k = 1 AND NOT EXISTS (
    SELECT 1 FROM alerts a
    WHERE a.pm_sk IS NOT DISTINCT FROM f.pm_sk AND a.src_sk IS NOT DISTINCT FROM f.src_sk
      AND a.pat_acct IS NOT DISTINCT FROM f.pat_acct AND a.note IS NOT DISTINCT FROM f.note
      AND a.code IS NOT DISTINCT FROM f.code)
), inserted AS (
  SELECT TIMESTAMP '2022-01-21 00:00:00' AS created_at, l.cust_id, f.pat_acct, l.claim_num, f.pm_sk, f.src_sk, l.charges,
         CAST(NULL AS VARCHAR) AS claim_type, l.patient_name, l.policy_number, l.insurance_name,
         CAST(NULL AS VARCHAR) AS vx_carrier_lob, CAST(NULL AS VARCHAR) AS work_comp_flag, f.note, f.code,
         CASE WHEN l.pm_sk IS NOT NULL THEN DATE '2022-01-21' END AS effective_date,
         CASE WHEN l.pm_sk IS NOT NULL THEN FALSE END AS processed, CAST(NULL AS TIMESTAMP) AS processed_at,
         CASE WHEN l.pm_sk IS NOT NULL THEN f.assigned END AS assigned
  FROM fresh f LEFT JOIN latest l ON l.pm_sk = f.pm_sk
)
SELECT created_at, cust_id, pat_acct, claim_num, pm_sk, src_sk, charges, claim_type, patient_name, policy_number, insurance_name, vx_carrier_lob, work_comp_flag, note, code, effective_date, processed, processed_at, assigned FROM inserted
