-- The code that each line needs from each master, null where it needs none.
SELECT mg,
       unnest(['commodity_codes', 'mg_pg', 'mg_gt', 'account_types', 'account_categories',
               'posting_rules', 'allowed_combos']) AS master,
       unnest([mg, mg, mg, replace(ac, ' ', ''), replace(ac, ' ', ''), gl, mg || '-' || gl]) AS code
FROM map_lines
