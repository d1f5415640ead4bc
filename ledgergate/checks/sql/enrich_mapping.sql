-- uses: shown_lines
SELECT l.*, p.pg, t.uniquename AS account_type, k.knttp AS account_category,
       c.uniquename IS NOT NULL AS known_mg, r.gl_from, r.gl_to, r.ap, r.proj,
       (SELECT min(gt_code) FROM mg_gt g WHERE g.mg = l.mg) AS gt_code
FROM shown_lines l
LEFT JOIN commodity_codes c ON c.uniquename = l.mg
LEFT JOIN mg_pg p ON p.mg = l.mg
LEFT JOIN account_types t ON replace(t.name, ' ', '') = replace(l.ac, ' ', '')
LEFT JOIN account_categories k ON replace(k.knttx, ' ', '') = replace(l.ac, ' ', '')
LEFT JOIN (FROM posting_rules WHERE firm = 'F1') r ON r.gl_from = l.gl
