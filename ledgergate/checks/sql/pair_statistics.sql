-- uses: shown_lines
SELECT mg, ac,
       count(*) AS n_lines,
       count(DISTINCT preferred) AS n_preferred_values,
       count(DISTINCT amt_rec) AS n_amt_rec_values,
       count(*) FILTER (dflt = 'Yes') AS n_defaults,
       count(gl) AS n_ledger_lines,
       count(DISTINCT gl) AS n_ledgers
FROM shown_lines
WHERE dflt IN ('Yes', 'No') AND mg IS NOT NULL AND ac IS NOT NULL
GROUP BY mg, ac
