-- Verified city and state for open bills held for city name or state.
WITH ref AS (SELECT zip5, min({'city': city, 'state': state}) AS cs FROM address_ref GROUP BY zip5),
b AS (
  SELECT id, substr(regexp_replace(content['patient_zip'], '\D', '', 'g'), 1, 5) AS zip5,
         CASE WHEN len(list_filter(string_split(content['holding_info'], ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) = 1
              THEN 'N' ELSE 'Y' END AS holding_flag
  FROM pending
  WHERE processed = FALSE AND (contains(content['holding_info'], 'city name') OR contains(content['holding_info'], 'state'))
)
SELECT b.id, ref.cs.city AS patient_city, ref.cs.state AS patient_state, b.holding_flag, 'N' AS reject_flag
FROM b JOIN ref ON ref.zip5 = b.zip5
