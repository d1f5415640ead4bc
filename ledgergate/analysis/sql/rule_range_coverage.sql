SELECT gl, n_lines,
       count(gl_from) AS n_rules,
       count(*) FILTER (gl_from <> gl_to) AS n_ranges,
       count(*) FILTER (ap = 'X' AND proj IS NOT NULL) AS n_permitting,
       CASE WHEN n_rules = 0 THEN 'uncovered' WHEN n_permitting = 0 THEN 'refused'
            WHEN n_permitting < n_rules THEN 'conflict' ELSE 'permitted' END AS status
FROM (SELECT gl, count(*) AS n_lines FROM map_lines WHERE gl IS NOT NULL GROUP BY gl)
LEFT JOIN (FROM posting_rules WHERE firm = 'F1') ON gl BETWEEN gl_from AND gl_to
GROUP BY gl, n_lines
