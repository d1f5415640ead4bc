-- The exact report on normalised tables, with each line's and company's own spelling put back.
WITH entries AS (
    WITH map_lines AS (
        SELECT lower(rtrim(mg, ' ')) AS mg, lower(rtrim(ac, ' ')) AS ac,
               lower(rtrim(gl, ' ')) AS gl,
               CASE lower(rtrim(COLUMNS('^(preferred|dflt|amt_rec)$'), ' '))
                    WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No'
                    ELSE lower(rtrim(COLUMNS('^(preferred|dflt|amt_rec)$'), ' ')) END AS "\1",
               line AS own
        FROM map_lines line
    ), posting_rules AS (
        SELECT lower(rtrim(COLUMNS('^gl_.*'), ' ')) AS "\0", proj,
               replace(rtrim(ap, ' '), 'x', 'X') AS ap, replace(rtrim(firm, ' '), 'f', 'F') AS firm
        FROM posting_rules
    ),
    commodity_codes AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM commodity_codes),
    mg_pg AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM mg_pg),
    mg_gt AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM mg_gt),
    account_types AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM account_types),
    account_categories AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM account_categories),
    ledger_accounts AS (SELECT lower(rtrim(COLUMNS(*), ' ')) FROM ledger_accounts),
    scope_codes AS (SELECT lower(rtrim(bukrs, ' ')) AS bukrs FROM scope_codes),
    company_codes AS (SELECT DISTINCT lower(rtrim(bukrs, ' ')) AS bukrs FROM company_codes)
    FROM ({{report_entries}})
)
SELECT c.bukrs, own.mg, own.ac,
       if(preferred IN ('Yes', 'No'), preferred, own.preferred) AS preferred, own.gl,
       if(dflt IN ('Yes', 'No'), dflt, own.dflt) AS dflt, own.amt_rec,
       c01, c02, c03, c04, c05, c06, c07, c08, c09, c10, c11, c12, c13, c14, c15,
       if(lower(rtrim(concat(own.mg, '-', own.gl), ' '))
              IN (SELECT lower(rtrim(uniquename, ' ')) FROM allowed_combos),
          '', 'Invalid MGGL(FMD)') AS c16,
       c17
FROM entries e
JOIN company_codes c ON lower(rtrim(c.bukrs, ' ')) = e.bukrs
