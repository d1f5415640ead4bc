-- uses: sheet_verdicts
SELECT n_lines, n_distinct_lines, v03, n_mg_ac, n_mg_ac_preferred, v07, n_mg_ac_amt_rec, v09,
       n_mg_ac_gl, n_mg_ac_gl_dflt, v13
FROM sheet_verdicts
