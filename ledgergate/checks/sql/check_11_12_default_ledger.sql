-- uses: line_outcomes
SELECT mg, ac, preferred, gl, dflt, amt_rec, c11, c12 FROM line_outcomes
