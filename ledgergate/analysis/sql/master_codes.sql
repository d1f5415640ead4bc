-- Every master row under the code by which lines find it, with all its values as one text.
SELECT 'commodity_codes' AS master, uniquename AS code, to_json(t) AS version FROM commodity_codes t
UNION ALL SELECT 'mg_pg', mg, to_json(t) FROM mg_pg t
UNION ALL SELECT 'mg_gt', mg, to_json(t) FROM mg_gt t
UNION ALL SELECT 'account_types', replace(name, ' ', ''), to_json(t) FROM account_types t
UNION ALL SELECT 'account_categories', replace(knttx, ' ', ''), to_json(t) FROM account_categories t
UNION ALL SELECT 'posting_rules', gl_from, to_json(t) FROM posting_rules t WHERE firm = 'F1'
UNION ALL SELECT 'allowed_combos', uniquename, to_json(t) FROM allowed_combos t
UNION ALL SELECT 'ledger_accounts', saknr, to_json(t) FROM ledger_accounts t
UNION ALL SELECT 'company_codes', bukrs, to_json(t) FROM company_codes t
