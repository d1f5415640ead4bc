-- uses: entry_failures
SELECT (row_number() OVER (ORDER BY n_entries DESC, check_no, code NULLS FIRST))::INTEGER AS place,
       *
FROM (
    SELECT check_no,
           CASE check_no WHEN 2 THEN replace(ac, ' ', '') WHEN 15 THEN gl
                WHEN 16 THEN concat(mg, '-', gl) WHEN 17 THEN gl || ':' || bukrs
                ELSE mg END AS code,
           count(*) AS n_entries, count(DISTINCT mg) AS n_groups
    FROM entry_failures
    WHERE len(failed) = 1 AND check_no IN (1, 2, 13, 14, 15, 16, 17)
    GROUP BY 1, 2
)
QUALIFY place <= 100
