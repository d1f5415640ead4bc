-- uses: firm_entries
WITH chosen AS (
    SELECT bukrs
    FROM ledger_accounts
    WHERE saknr IN (SELECT gl FROM map_lines)
    GROUP BY bukrs
    HAVING count(DISTINCT saknr) > (SELECT count(DISTINCT gl) / 2 FROM map_lines)
)
SELECT bukrs,
       count(*) FILTER (NOT is_valid) AS n_errors,
       count(*) FILTER (is_valid) AS n_relation,
       count(*) FILTER (is_valid AND dflt = 'Yes') AS n_export
FROM firm_entries
SEMI JOIN chosen USING (bukrs)
WHERE firm = 'F1'
GROUP BY bukrs
