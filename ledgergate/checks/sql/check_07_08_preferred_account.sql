-- uses: line_outcomes
SELECT mg, ac, preferred, gl, dflt, amt_rec, c07, c08 FROM line_outcomes
