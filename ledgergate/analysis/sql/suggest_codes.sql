WITH cells AS (
    SELECT false AS is_known, unnest(['mg', 'gl', 'ac']) AS column_name,
           unnest([mg, gl, ac]) AS value
    FROM map_lines
    UNION ALL SELECT true, 'mg', uniquename FROM commodity_codes
    UNION ALL SELECT true, 'gl', saknr FROM ledger_accounts
    UNION ALL SELECT true, 'ac', name FROM account_types
), codes AS (
    SELECT is_known, column_name, value, count(*) AS n_lines,
           if(column_name = 'ac', replace(value, ' ', ''), value) AS code,
           translate(replace(value, ' ', ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY 1, 2, 3
), strangers AS (
    FROM codes ANTI JOIN (FROM codes WHERE is_known) USING (column_name, code)
), near AS (
    -- DuckDB's levenshtein counts bytes, so it only narrows down; one edit is tested by slicing.
    SELECT s.column_name, s.value, k.value AS candidate, (s.text <> k.text)::INTEGER AS distance
    FROM strangers s
    JOIN (FROM codes WHERE is_known) k ON k.column_name = s.column_name
    WHERE CASE WHEN levenshtein(s.text, k.text) <= 4 THEN list_bool_or([
        left(s.text, i) = left(k.text, i)
        AND (substr(s.text, i + 2) IN (substr(k.text, i + 1), substr(k.text, i + 2))
             OR substr(s.text, i + 1) = substr(k.text, i + 2))
        FOR i IN range(length(s.text) + 1)]) END
    QUALIFY distance = min(distance) OVER (PARTITION BY s.column_name, s.value)
)
SELECT column_name, value AS entered, n_lines, min(distance) AS distance,
       count(candidate) AS n_candidates, min(candidate) AS suggestion
FROM strangers
LEFT JOIN near USING (column_name, value)
GROUP BY ALL
