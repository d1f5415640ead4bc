-- uses: ledger_outcomes
SELECT l.*, o.c15
FROM map_lines l
JOIN ledger_outcomes o ON o.gl IS NOT DISTINCT FROM l.gl AND o.firm = 'F1'
