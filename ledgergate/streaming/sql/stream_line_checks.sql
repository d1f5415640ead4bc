-- uses: line_outcomes, ledger_outcomes
SELECT mg, ac, preferred, l.gl, dflt, amt_rec,
       concat_ws(',', if(c01 <> '', '01', NULL), if(c02 <> '', '02', NULL),
                 if(c03 <> '', '03', NULL), if(c04 <> '', '04', NULL), if(c05 <> '', '05', NULL),
                 if(c13 <> '', '13', NULL), if(c14 <> '', '14', NULL), if(c15 <> '', '15', NULL),
                 if(c16 <> '', '16', NULL)) AS failed_checks,
       failed_checks = '' AS passed
FROM line_outcomes l
JOIN (SELECT gl, max(c15) AS c15 FROM ledger_outcomes WHERE firm = 'F1' GROUP BY gl) o
    ON o.gl IS NOT DISTINCT FROM l.gl
