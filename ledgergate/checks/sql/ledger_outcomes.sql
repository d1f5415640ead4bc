-- Check 15 for each firm and each ledger of the sheet, null included: one row per matching rule.
WITH firms AS (
    SELECT firm FROM posting_rules WHERE firm IS NOT NULL
    UNION SELECT unnest(['F1', 'F2', 'F3', 'F4'])
), ledgers AS (
    SELECT firm, unnest((SELECT list(DISTINCT gl) FROM map_lines)) AS gl FROM firms
)
SELECT l.firm, l.gl,
       CASE WHEN r.gl_from IS NULL THEN
                if(l.gl <> ALL (SELECT gl_from FROM posting_rules o WHERE o.firm = l.firm)
                   OR l.gl <> ALL (SELECT gl_to FROM posting_rules o WHERE o.firm = l.firm),
                   'GL is Not Present in GAR', 'Unknown Error')
            WHEN r.gl_to IS NULL THEN 'Unknown Error'
            WHEN r.gl_to <> r.gl_from THEN 'GL value Mismatch between FROM and TO Columns'
            WHEN r.ap = 'X' THEN if(r.proj IS NULL, 'No WBS Types Are Allowed', '')
            WHEN r.ap IS NOT NULL THEN 'Unknown Error'
            WHEN r.proj IS NULL THEN 'BOTH AP Entry And WBS Types Are Not Allowed'
            ELSE 'AP Entry Not Allowed' END AS c15
FROM ledgers l
LEFT JOIN posting_rules r ON r.firm = l.firm AND r.gl_from = l.gl
