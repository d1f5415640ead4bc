-- uses: firm_entries
SELECT c.bukrs, EXISTS (FROM scope_codes s WHERE s.bukrs = c.bukrs) AS in_scope,
       count(e.firm) AS n_entries,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (failed = [17]) AS n_only_ledger,
       n_valid / nullif(n_entries, 0) AS valid_share
FROM (SELECT DISTINCT bukrs FROM company_codes WHERE bukrs IS NOT NULL) c
LEFT JOIN (FROM firm_entries WHERE firm = 'F1') e ON e.bukrs = c.bukrs
GROUP BY c.bukrs
