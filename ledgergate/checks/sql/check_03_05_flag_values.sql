-- uses: line_outcomes
SELECT mg, ac, preferred, gl, dflt, amt_rec, c03, c04, c05 FROM line_outcomes
