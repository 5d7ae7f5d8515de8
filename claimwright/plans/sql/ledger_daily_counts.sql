-- Ledger rows per export day and customer for customers 101-103, newest ten groups.
SELECT CAST(created_at AS DATE) AS export_date, cust_id, count(*) AS n_rows
FROM export_ledger WHERE cust_id IN (101, 102, 103)
GROUP BY ALL
ORDER BY export_date DESC NULLS LAST, cust_id
LIMIT 10
