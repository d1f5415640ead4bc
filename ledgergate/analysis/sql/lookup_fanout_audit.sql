-- uses: master_codes, needed_codes
SELECT master, code, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
       (SELECT count(*) FROM needed_codes n WHERE n.master = m.master AND n.code = m.code)
           AS n_lines
FROM master_codes m
WHERE code IS NOT NULL
  AND master IN ('mg_pg', 'commodity_codes', 'account_types', 'account_categories', 'posting_rules')
GROUP BY master, code
HAVING n_rows > 1
