-- uses: ledger_outcomes
SELECT o.firm, o.c15, count(*) AS n_rows, count(DISTINCT l.gl) AS n_ledgers
FROM map_lines l
JOIN ledger_outcomes o ON o.gl IS NOT DISTINCT FROM l.gl
WHERE o.firm IN (SELECT firm FROM posting_rules)
GROUP BY ALL
