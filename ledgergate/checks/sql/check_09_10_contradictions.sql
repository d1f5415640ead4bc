-- uses: line_outcomes
SELECT mg, ac, preferred, gl, dflt, amt_rec, c09, c10 FROM line_outcomes
