-- Each firm's lines after the lookups, with the outcomes of checks 01 to 16.
-- uses: line_outcomes, ledger_outcomes
WITH looked_up AS (
    SELECT o.firm, o.c15, p.pg, t.uniquename AS account_type, k.knttp AS account_category,
           (SELECT min(gt_code) FROM mg_gt g WHERE g.mg = l.mg) AS gt_code,
           l.* REPLACE (
               CASE preferred WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE preferred END
                   AS preferred,
               CASE dflt WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE dflt END AS dflt)
    FROM line_outcomes l
    JOIN ledger_outcomes o ON o.gl IS NOT DISTINCT FROM l.gl
    LEFT JOIN commodity_codes c ON c.uniquename = l.mg
    LEFT JOIN mg_pg p ON p.mg = l.mg
    LEFT JOIN account_types t ON replace(t.name, ' ', '') = replace(l.ac, ' ', '')
    LEFT JOIN account_categories k ON replace(k.knttx, ' ', '') = replace(l.ac, ' ', '')
)
SELECT *, if(count(*) OVER (PARTITION BY firm, mg, ac, preferred, gl, dflt, amt_rec) > 1,
             'Duplicate Row', '') AS c06
FROM looked_up
