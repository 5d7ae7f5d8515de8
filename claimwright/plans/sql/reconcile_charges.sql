-- Charge-total holds resolved against the service-line sum.
WITH t AS (
  SELECT id, content,
         list_filter(list_transform(map_entries(content), lambda e: CASE
           WHEN contains(e.key, 'LX') AND contains(e.key, 'charge') AND NOT contains(e.key, 'non_covered')
           THEN TRY_CAST(e.value AS DECIMAL(18,2)) END), lambda v: v IS NOT NULL) AS amounts,
         TRY_CAST(content['total_charges'] AS DECIMAL(18,2)) AS total,
         content['holding_info'] AS hold,
         CASE WHEN len(list_filter(string_split(content['holding_info'], ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) = 1
              THEN 'N' ELSE 'Y' END AS flag
  FROM pending
  WHERE processed = FALSE AND contains(content['holding_info'], '<>') AND contains(content['holding_info'], 'sum of charges')
), s AS (
  SELECT *, CAST(coalesce(list_sum(amounts), 0) AS DECIMAL(18,2)) AS line_sum FROM t
), a AS (
  SELECT *, CASE WHEN len(amounts) = 0 OR line_sum = 0 OR total IS NULL THEN 'held'
                 WHEN abs(total - line_sum) / line_sum <= 1 THEN 'fixed' ELSE 'rejected' END AS action
  FROM s
)
SELECT id, action, line_sum,
       CASE action
         WHEN 'fixed' THEN map_concat(content, MAP {'total_charges': CAST(line_sum AS VARCHAR), 'balance': CAST(line_sum AS VARCHAR),
                                                    'holding_flag': flag, 'reject_flag': 'N'})
         WHEN 'rejected' THEN map_concat(content, MAP {'reject_info': hold, 'holding_info': '', 'reject_flag': 'Y', 'holding_flag': flag})
         ELSE content END AS content
FROM a
