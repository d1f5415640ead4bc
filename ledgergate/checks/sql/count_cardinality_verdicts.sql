-- uses: sheet_verdicts
SELECT n_lines, n_mg, n_mg_ac, n_mg_ac_preferred, n_mg_ac_gl, n_pref_mg, n_pref_mg_ac,
       n_dflt_mg_ac, n_dflt_mg_ac_gl, n_both_lines, n_both_mg, v12, v15
FROM sheet_verdicts
