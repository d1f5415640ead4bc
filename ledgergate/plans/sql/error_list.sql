-- uses: report_entries
SELECT bukrs, mg, ac, preferred, gl, dflt, amt_rec, error_columns FROM report_entries
