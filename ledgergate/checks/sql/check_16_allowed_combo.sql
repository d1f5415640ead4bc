-- uses: line_outcomes
SELECT mg, ac, preferred, gl, dflt, amt_rec, c16 FROM line_outcomes
