WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS n
    FROM map_lines
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (mg, ac, preferred, gl, dflt, amt_rec))
)
SELECT column_name,
       count(n) - count(value) AS n_null,
       count(*) FILTER (regexp_full_match(value, ' *')) AS n_blank,
       count(*) FILTER ((value LIKE ' %' OR value LIKE '% ') AND regexp_matches(value, '[^ ]'))
           AS n_padded,
       count(*) FILTER (regexp_matches(value, '[^\x20-\x7E]')) AS n_unusual,
       count(DISTINCT value) AS n_distinct,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value,
       coalesce(max(n), 0) AS n_top
FROM (SELECT unnest(['mg', 'ac', 'preferred', 'gl', 'dflt', 'amt_rec']) AS column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
