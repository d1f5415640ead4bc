-- uses: report_entries
SELECT bukrs, mg, ac, preferred, gl, dflt, amt_rec, pg, account_type, account_category, gt_code
FROM report_entries
WHERE is_valid
