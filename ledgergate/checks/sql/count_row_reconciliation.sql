-- uses: sheet_verdicts, line_outcomes, check_06_duplicate_row
WITH flagged AS (
    SELECT (SELECT count(*) FROM shown_lines l
            SEMI JOIN (SELECT DISTINCT to_json([mg, ac, preferred, gl, dflt, amt_rec]) AS line
                       FROM check_06_duplicate_row WHERE c06 <> '') d
                ON d.line = to_json([l.mg, l.ac, l.preferred, l.gl, l.dflt, l.amt_rec])) AS n03,
           count(*) FILTER (c09 IS DISTINCT FROM '') AS n07,
           count(*) FILTER (c10 IS DISTINCT FROM '') AS n09,
           count(*) FILTER (c07 IS DISTINCT FROM '' OR c08 IS DISTINCT FROM '') AS n12,
           count(*) FILTER (c12 IS DISTINCT FROM '') AS n13,
           count(*) FILTER (c11 IS DISTINCT FROM '') AS n15
    FROM line_outcomes
), paired AS (
    SELECT unnest([3, 7, 9, 12, 13, 15]) AS count_check,
           unnest((SELECT [v03, v07, v09, v12, v13, v15] FROM sheet_verdicts)) AS verdict,
           unnest([n03, n07, n09, n12, n13, n15]) AS n_flagged
    FROM flagged
)
SELECT *, CASE WHEN verdict = '' AND n_flagged = 0 THEN 'clean'
               WHEN verdict = '' THEN 'rows_only'
               WHEN n_flagged = 0 THEN 'counts_only'
               ELSE 'both' END AS status
FROM paired
