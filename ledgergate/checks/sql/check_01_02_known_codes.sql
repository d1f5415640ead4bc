-- uses: line_outcomes
SELECT mg, ac, preferred, gl, dflt, amt_rec, c01, c02 FROM line_outcomes
