-- uses: master_codes
WITH combos AS (
    SELECT uniquename, length(uniquename) + 1 - instr(reverse(uniquename), '-') AS hyphen
    FROM allowed_combos
), links AS (
    SELECT 'pg_group' AS link, 'commodity_codes' AS master, mg AS code FROM mg_pg
    UNION ALL SELECT 'gt_group', 'commodity_codes', mg FROM mg_gt
    UNION ALL SELECT 'combo_group', 'commodity_codes', left(uniquename, hyphen - 1) FROM combos
    UNION ALL SELECT 'rule_ledger', 'ledger_accounts', gl_from FROM posting_rules
    UNION ALL SELECT 'combo_ledger', 'ledger_accounts', substr(uniquename, hyphen + 1) FROM combos
    UNION ALL SELECT 'ledger_company', 'company_codes', bukrs FROM ledger_accounts
)
SELECT link, code, count(*) AS n_rows
FROM links
ANTI JOIN master_codes USING (master, code)
WHERE code IS NOT NULL
GROUP BY ALL
