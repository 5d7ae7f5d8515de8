-- Alerts left after removing the 2022-01-20 load.
SELECT * FROM alerts WHERE created_at IS NULL OR CAST(created_at AS DATE) <> DATE '2022-01-20'
