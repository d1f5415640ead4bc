-- uses: report_entries
SELECT row_number() OVER (ORDER BY bukrs, mg NULLS FIRST, preferred DESC NULLS LAST,
                                   ac NULLS FIRST, dflt DESC NULLS LAST, gl NULLS FIRST) AS row_no,
       bukrs, mg, preferred, ac, dflt, gl
FROM report_entries
