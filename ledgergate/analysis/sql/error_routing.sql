-- uses: entry_failures
SELECT CASE WHEN check_no <= 12 THEN 'firm' WHEN check_no <= 14 THEN 'internal'
            ELSE 'external' END AS owner,
       mg, ac, preferred, gl, dflt, amt_rec,
       string_agg(DISTINCT check_code, ',' ORDER BY check_code) AS failed_checks,
       count(DISTINCT entry_no) AS n_entries, count(DISTINCT bukrs) AS n_companies
FROM entry_failures
GROUP BY ALL
