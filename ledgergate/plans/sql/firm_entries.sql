-- The entries of every firm in every company, with all outcomes and the failed checks' numbers.
-- uses: firm_lines
WITH expanded AS (
    SELECT unnest((SELECT list(bukrs) FROM company_codes WHERE bukrs IS NOT NULL)) AS bukrs, *
    FROM firm_lines
)
SELECT e.*, a.bukrs AS ledger_bukrs, a.saknr AS ledger_saknr,
       if(a.saknr IS NULL, 'Invalid CC-GL', '') AS c17,
       [c01, c02, c03, c04, c05, c06, c07, c08, c09, c10, c11, c12, c13, c14, c15, c16, c17]
           AS outcomes,
       [n::INTEGER FOR n IN range(1, 18) IF outcomes[n] IS DISTINCT FROM ''] AS failed,
       len(failed) = 0 AS is_valid
FROM expanded e
LEFT JOIN ledger_accounts a ON a.bukrs = e.bukrs AND a.saknr = e.gl
