-- uses: master_codes, needed_codes
SELECT master, code, count(*) AS n_lines, count(DISTINCT mg) AS n_groups
FROM needed_codes
ANTI JOIN master_codes USING (master, code)
WHERE code IS NOT NULL
GROUP BY ALL
