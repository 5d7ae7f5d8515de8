-- Pay-to and facility addresses equal to a verified address, with the zip9 that replaces the zip.
WITH ref AS (SELECT addr1, city, state, zip5, min(zip9) AS zip9 FROM address_ref GROUP BY ALL),
a AS (
  SELECT pm_sk, 'pay_to' AS prefix, content['pay_to_addr1'] AS addr1, content['pay_to_city'] AS city,
         content['pay_to_state'] AS state, content['pay_to_zip'] AS zip FROM pre_billing
  UNION ALL
  SELECT pm_sk, 'facility', content['facility_addr1'], content['facility_city'],
         content['facility_state'], content['facility_zip'] FROM pre_billing
)
SELECT a.pm_sk, a.prefix, a.zip AS old_zip, ref.zip9 AS new_zip
FROM a JOIN ref ON a.addr1 = ref.addr1 AND a.city = ref.city AND a.state = ref.state AND a.zip = ref.zip5
