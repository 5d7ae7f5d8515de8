-- The alerts table as restored from its backup: every row unchanged.
SELECT * FROM alerts
