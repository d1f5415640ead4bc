-- uses: load_sheet_csv
WITH sheets AS (SELECT DISTINCT upload_id FROM sheet_uploads), sheet_lines AS (FROM load_sheet_csv)
SELECT upload_id, n_lines, n_distinct_lines, v03, n_mg, n_mg_ac, n_mg_ac_preferred, v07,
       n_mg_ac_amt_rec, v09, n_pref_mg, n_pref_mg_ac, v12, v13, n_both_mg, v15
FROM ({{counts_by_sheet}})
