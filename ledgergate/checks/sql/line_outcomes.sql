-- Each stored line with the outcomes of the checks that never multiply it.
-- uses: group_statistics, pair_statistics
SELECT l.*,
       if(l.mg IN (SELECT uniquename FROM commodity_codes), '', 'Invalid MG') AS c01,
       if(replace(l.ac, ' ', '') IN (SELECT replace(name, ' ', '') FROM account_types),
          '', 'Invalid Account Assignment') AS c02,
       if(l.preferred IN ('Yes', 'No', '1', '0'), '',
          'Value Other Than Yes/No in "Is Preferred Account Assignment?" column') AS c03,
       if(l.dflt IN ('Yes', 'No', '1', '0'), '',
          'Value Other Than Yes/No in "Is Default GL?" column') AS c04,
       if(l.amt_rec IN ('Yes', 'No'), '',
          'Value Other Than Yes/No in "Requires Receive by Amount to be enabled?" column') AS c05,
       if(g.n_preferred_lines > 0,
          CASE g.n_preferred_accounts WHEN 0 THEN 'Unknown Error' WHEN 1 THEN ''
               ELSE 'More than one Preferred Account Assignment' END, NULL) AS c07,
       CASE WHEN g.n_preferred_lines > 0 THEN ''
            WHEN g.n_flagged_lines > 0 THEN 'No Preferred Account Assignment' END AS c08,
       CASE WHEN p.n_preferred_values = 0 THEN 'Unknown Error'
            WHEN p.n_preferred_values = 1 THEN ''
            WHEN p.n_preferred_values > 1 THEN 'Contradictory AccountAssignment Preference'
       END AS c09,
       CASE WHEN p.n_amt_rec_values = 0 THEN 'Unknown Error'
            WHEN p.n_amt_rec_values = 1 THEN ''
            WHEN p.n_amt_rec_values > 1 THEN 'Contradictory ReceiveByAmount Preference' END AS c10,
       CASE WHEN p.n_defaults = 0 THEN 'No Default GL Chosen'
            WHEN p.n_defaults = 1 THEN ''
            WHEN p.n_defaults > 1 THEN 'More than 1 Default GL Chosen' END AS c11,
       CASE WHEN p.n_ledger_lines = p.n_ledgers THEN ''
            WHEN p.n_ledger_lines > p.n_ledgers THEN 'Yes-Duplicate GL in the MG-AC Combo'
       END AS c12,
       if(l.mg IN (SELECT mg FROM mg_pg), '', 'No Valid PG Mapping') AS c13,
       if(l.mg IN (SELECT mg FROM mg_gt), '', 'No Valid GTCode Mapping') AS c14,
       if(concat(l.mg, '-', l.gl) IN (SELECT uniquename FROM allowed_combos),
          '', 'Invalid MGGL(FMD)') AS c16
FROM map_lines l
LEFT JOIN group_statistics g ON g.mg = l.mg
LEFT JOIN pair_statistics p ON p.mg = l.mg AND p.ac = l.ac
