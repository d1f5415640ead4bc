-- uses: sheet_verdicts
SELECT n_lines, n_distinct_lines, v03, n_mg, n_mg_ac, n_mg_ac_preferred, v07, n_mg_ac_amt_rec, v09,
       n_pref_mg, n_pref_mg_ac, v12, v13, n_both_mg, v15
FROM sheet_verdicts
