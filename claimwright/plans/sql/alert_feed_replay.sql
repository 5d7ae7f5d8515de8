-- Alert history rebuilt from every stored feed.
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
), firsts AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY pm_sk, src_sk, pat_acct, note, code ORDER BY feed_date, file_name, line_no) AS k
    FROM parsed p) WHERE k = 1
)
SELECT CAST(f.feed_date AS TIMESTAMP) AS created_at, l.cust_id, f.pat_acct, l.claim_num, f.pm_sk, f.src_sk, l.charges,
       c.content['claim_type'] AS claim_type, l.patient_name, l.policy_number, l.insurance_name,
       c.content['vx_carrier_lob'] AS vx_carrier_lob, nullif(c.content['work_comp_flag'], '') AS work_comp_flag,
       f.note, f.code, f.feed_date AS effective_date,
       CASE WHEN l.pm_sk IS NULL THEN NULL WHEN f.feed_date <= CAST(l.created_at AS DATE) THEN TRUE ELSE FALSE END AS processed,
       CASE WHEN l.pm_sk IS NOT NULL AND f.feed_date <= CAST(l.created_at AS DATE) THEN CAST(CAST(l.created_at AS DATE) AS TIMESTAMP) END AS processed_at,
       f.assigned
FROM firsts f LEFT JOIN latest l ON l.pm_sk = f.pm_sk LEFT JOIN pre_billing c ON c.pm_sk = f.pm_sk
