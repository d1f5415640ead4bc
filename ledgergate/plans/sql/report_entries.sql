-- The entries of firm F1 in the chosen companies, with their error list.
-- uses: firm_entries
SELECT *, array_to_string([if(n IN failed, [
    '01. Valid MG?', '02. Valid AccountType?', '03. Valid MG Preference?',
    '04. Valid GL Defaulting?', '05. Valid ReceiveByAmount Preference',
    '06. Duplicate Row(s) exist?', '07. Preferred AC >1 for any MG(s)?',
    '08. No Preferred AC for any MG(s)?', '09. Contradicting AC Preference for any MG(s)?',
    '10. Contradicting Amt_Rec Preference for any MG(s)?',
    '11. Default GL<>1 for any MG-AC combo(s)?', '12. Duplicate GL in any MG-AC Combo(s)?',
    '13. Valid PG Mapping Present for MG?', '14. Valid GTCode Mapping Present for MG?',
    '15. Valid GAR-entry?', '16. Valid MGGL Combo as per MGGL FMD?', '17. Valid CC-GL combo?'
    ][n], '') FOR n IN range(1, 18)], '-') AS error_columns
FROM firm_entries
WHERE firm = 'F1' AND bukrs IN (SELECT bukrs FROM scope_codes)
