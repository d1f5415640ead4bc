-- One row per entry and check that it fails.
-- uses: report_entries
SELECT *, printf('%02d', check_no) AS check_code
FROM (SELECT *, unnest(failed) AS check_no
      FROM (SELECT row_number() OVER () AS entry_no, * FROM report_entries))
