-- uses: check_17_company_ledger
WITH closed AS (
    SELECT DISTINCT bukrs, gl FROM check_17_company_ledger WHERE c17 <> ''
), ledgers AS (
    SELECT gl, count(*) AS n_lines, count(*) FILTER (dflt IN ('Yes', '1')) AS n_default_lines,
           (SELECT count(DISTINCT bukrs) FROM ledger_accounts WHERE saknr = gl) AS n_open_elsewhere
    FROM map_lines
    GROUP BY gl
)
SELECT *, if(n_open_elsewhere > 0, 'extend', 'create') AS action FROM closed JOIN ledgers USING (gl)
