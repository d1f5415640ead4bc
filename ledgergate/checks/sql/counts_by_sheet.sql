-- The counts and verdicts of each of the sheets, from sheet_lines. To be embedded beneath both.
WITH coded AS (
    SELECT upload_id, 1 AS line, mg, gl, amt_rec, concat(mg, '-', ac) AS pair,
           CASE preferred WHEN 'Yes' THEN '1' WHEN 'No' THEN '0' ELSE preferred END AS p,
           CASE dflt WHEN 'Yes' THEN '1' WHEN 'No' THEN '0' ELSE dflt END AS d
    FROM sheet_lines
), counts AS (
    SELECT s.upload_id,
           count(line) AS n_lines,
           count(DISTINCT concat(pair, '-', p, '-', gl, '-', d, '-', amt_rec)) FILTER (line = 1)
               AS n_distinct_lines,
           count(DISTINCT mg) AS n_mg,
           count(DISTINCT pair) AS n_mg_ac,
           count(DISTINCT pair || concat('-', p)) AS n_mg_ac_preferred,
           count(DISTINCT pair || concat('-', gl)) AS n_mg_ac_gl,
           count(DISTINCT pair || concat('-', gl, '-', d)) AS n_mg_ac_gl_dflt,
           count(DISTINCT pair || concat('-', amt_rec)) AS n_mg_ac_amt_rec,
           count(DISTINCT mg) FILTER (p = '1') AS n_pref_mg,
           count(DISTINCT pair) FILTER (p = '1') AS n_pref_mg_ac,
           count(DISTINCT pair) FILTER (d = '1') AS n_dflt_mg_ac,
           count(DISTINCT pair || concat('-', gl)) FILTER (d = '1') AS n_dflt_mg_ac_gl,
           count(mg) FILTER (p = '1' AND d = '1') AS n_both_lines,
           count(DISTINCT mg) FILTER (p = '1' AND d = '1') AS n_both_mg
    FROM sheets s
    LEFT JOIN coded c ON c.upload_id = s.upload_id
    GROUP BY s.upload_id
)
SELECT *,
       if(n_lines = n_distinct_lines, '', 'Yes-Duplicates in MG_AC_GL_Map') AS v03,
       CASE WHEN n_mg_ac_preferred > n_mg_ac THEN 'AC is marked both Yes/No for some MG(s)'
            WHEN n_mg_ac_preferred = n_mg_ac THEN ''
            ELSE 'Unknown error' END AS v07,
       CASE WHEN n_mg_ac_amt_rec > n_mg_ac
                THEN 'ReceiveByAmount is marked both Yes/No for some MG-AC Combo(s)'
            WHEN n_mg_ac_amt_rec = n_mg_ac THEN ''
            ELSE 'Unknown error' END AS v09,
       CASE WHEN n_mg_ac_gl_dflt > n_mg_ac_gl
                THEN 'GL is marked both Yes/No for some MG-AC Combo(s)'
            WHEN n_mg_ac_gl_dflt = n_mg_ac_gl THEN ''
            ELSE 'Unknown error' END AS v13,
       CASE WHEN n_mg_ac <> n_mg_ac_preferred THEN 'AC Preference Contradiction'
            WHEN n_mg = n_pref_mg AND n_pref_mg = n_pref_mg_ac THEN ''
            WHEN n_mg > n_pref_mg AND n_pref_mg = n_pref_mg_ac THEN 'MGs with no Preferred AC exist'
            WHEN n_mg > n_pref_mg_ac AND n_pref_mg_ac > n_pref_mg
                THEN 'MGs with Both >1 and 0 Preferred AC exist'
            ELSE 'Unknown Error' END AS v12,
       CASE WHEN n_mg = n_both_mg AND n_both_mg = n_both_lines AND n_lines = n_mg_ac_gl
                 AND n_mg_ac = n_dflt_mg_ac AND n_dflt_mg_ac = n_dflt_mg_ac_gl THEN ''
            WHEN n_mg_ac > n_dflt_mg_ac AND n_dflt_mg_ac = n_dflt_mg_ac_gl
                THEN 'MG-AC Combos with no Default GL exist'
            WHEN n_mg_ac = n_dflt_mg_ac AND n_dflt_mg_ac < n_dflt_mg_ac_gl
                THEN 'MG-AC Combos with >1 Default GL exist'
            WHEN n_mg_ac > n_dflt_mg_ac AND n_dflt_mg_ac < n_dflt_mg_ac_gl
                THEN 'MG-AC Combos with Both >1 and 0 Default GL exist'
            ELSE 'Unknown error' END AS v15
FROM counts
