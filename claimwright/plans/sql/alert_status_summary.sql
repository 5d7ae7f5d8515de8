-- Alert counts and distinct notes per scope, effective date and state.
SELECT CASE WHEN regexp_matches(assigned, 'intake east', 'i') THEN 'owner' ELSE 'others' END AS scope,
       effective_date, processed, count(*) AS alerts,
       string_agg(DISTINCT note, ';   ' ORDER BY note) AS notes
FROM alerts
WHERE assigned IS NOT NULL
GROUP BY ALL
