-- uses: valid_entries
SELECT bukrs, mg, bool_or(leads) AS resolved,
       min(ac) FILTER (leads) AS ac, min(gl) FILTER (leads) AS gl,
       min(amt_rec) FILTER (leads) AS amt_rec, min(account_type) FILTER (leads) AS account_type,
       count(DISTINCT e.ac) AS n_accounts, count(DISTINCT e.gl) AS n_ledgers
FROM (SELECT *, preferred = 'Yes' AND dflt = 'Yes' AS leads FROM valid_entries) e
GROUP BY bukrs, mg
