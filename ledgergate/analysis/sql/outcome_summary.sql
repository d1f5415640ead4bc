-- uses: report_entries
SELECT check_no::INTEGER AS check_no, coalesce(text, '(none)') AS outcome,
       count(*) AS n_entries, count(DISTINCT mg) AS n_groups,
       count(*) / (SELECT count(*) FROM report_entries) AS share
FROM (SELECT mg, unnest(outcomes) AS text, unnest(range(1, 18)) AS check_no FROM report_entries)
GROUP BY 1, 2
