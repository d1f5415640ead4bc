-- uses: master_codes
WITH used AS (
    SELECT unnest(['commodity_codes', 'allowed_combos', 'ledger_accounts', 'account_types'])
               AS master,
           unnest([mg, concat(mg, '-', gl), gl, replace(ac, ' ', '')]) AS code
    FROM map_lines
)
SELECT master, code, count(*) AS n_rows
FROM master_codes
ANTI JOIN used USING (master, code)
WHERE code IS NOT NULL
  AND master IN ('commodity_codes', 'allowed_combos', 'ledger_accounts', 'account_types')
GROUP BY ALL
