-- uses: report_entries
SELECT *, (row_number() OVER ranking)::INTEGER AS place,
       sum(n_entries) OVER ranking / sum(n_entries) OVER () AS running_share
FROM (
    SELECT array_to_string([printf('%02d', n) FOR n IN failed], ',') AS failed_checks,
           count(*) AS n_entries, count(DISTINCT mg) AS n_groups
    FROM report_entries
    WHERE NOT is_valid
    GROUP BY 1
)
WINDOW ranking AS (ORDER BY n_entries DESC, failed_checks)
