-- uses: line_outcomes
SELECT mg, ac, preferred, gl, dflt, amt_rec, c13, c14 FROM line_outcomes
