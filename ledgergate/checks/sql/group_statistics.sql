SELECT mg,
       count(*) AS n_lines,
       count(*) FILTER (preferred IN ('Yes', 'No', '1', '0')) AS n_flagged_lines,
       count(*) FILTER (preferred IN ('Yes', '1')) AS n_preferred_lines,
       count(DISTINCT ac) AS n_accounts,
       count(DISTINCT ac) FILTER (preferred IN ('Yes', '1')) AS n_preferred_accounts
FROM map_lines
WHERE mg IS NOT NULL
GROUP BY mg
