-- Open held bills whose patient zip is longer than five characters, cut to five.
SELECT id, content['patient_zip'] AS old_zip, substr(content['patient_zip'], 1, 5) AS new_zip
FROM pending WHERE processed = FALSE AND length(content['patient_zip']) > 5
