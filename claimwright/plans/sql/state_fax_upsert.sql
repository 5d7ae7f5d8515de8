-- GRANITE's fax per state: the last newer number where there is one, else the stored one.
SELECT created_at, state, fax FROM lookups WHERE kind IN ('state_fax', 'state_fax_change') AND carrier = 'GRANITE'
QUALIFY row_number() OVER (PARTITION BY state ORDER BY kind = 'state_fax_change' DESC, entry_no DESC) = 1
