SELECT bukrs, n_listed, n_company_rows, n_company_rows > 0 AS selected, n_ledgers
FROM (
    SELECT s.bukrs, count(*) AS n_listed,
           (SELECT count(*) FROM company_codes c WHERE c.bukrs = s.bukrs) AS n_company_rows,
           (SELECT count(DISTINCT saknr) FROM ledger_accounts a WHERE a.bukrs = s.bukrs)
               AS n_ledgers
    FROM scope_codes s
    WHERE s.bukrs IS NOT NULL
    GROUP BY s.bukrs
)
