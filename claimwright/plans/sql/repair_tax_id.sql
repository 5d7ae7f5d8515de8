-- 8-digit tax ids on PB claims with the lost leading zero restored.
SELECT pm_sk, content['billing_provider_taxid'] AS old_taxid,
       '0' || substr(content['billing_provider_taxid'], 1, 1) || '-' || substr(content['billing_provider_taxid'], 2, 7) AS new_taxid
FROM pre_billing
WHERE status = 'PB' AND regexp_matches(content['billing_provider_taxid'], '^\d{8}$')
