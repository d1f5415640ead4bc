-- uses: report_entries
SELECT mg, (SELECT count(*) FROM map_lines l WHERE l.mg = g.mg) AS n_lines, n_entries, n_valid,
       coalesce(array_to_string([printf('%02d', n) FOR n IN failed], ','), '') AS failed_checks,
       CASE WHEN n_valid = n_entries THEN 'ready' WHEN n_valid = 0 THEN 'blocked'
            ELSE 'partial' END AS status
FROM (
    SELECT mg, count(*) AS n_entries, count(*) FILTER (is_valid) AS n_valid,
           list_sort(list_distinct(flatten(list(failed)))) AS failed
    FROM report_entries
    WHERE mg IS NOT NULL
    GROUP BY mg
) g
