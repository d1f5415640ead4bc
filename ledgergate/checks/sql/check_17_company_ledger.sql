WITH expanded AS (
    SELECT unnest((SELECT list(bukrs) FROM company_codes SEMI JOIN scope_codes USING (bukrs)))
               AS bukrs, *
    FROM map_lines
)
SELECT e.*, a.bukrs AS ledger_bukrs, a.saknr AS ledger_saknr,
       if(a.saknr IS NULL, 'Invalid CC-GL', '') AS c17
FROM expanded e
LEFT JOIN ledger_accounts a ON a.bukrs = e.bukrs AND a.saknr = e.gl
