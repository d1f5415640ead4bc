-- uses: load_sheet_csv
WITH statements AS (
    SELECT mg, upload_id, sent_at, sender, list_sort(list(to_json([
        ac, CASE preferred WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE preferred END, gl,
        CASE dflt WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE dflt END, amt_rec])::TEXT)) AS lines
    FROM load_sheet_csv
    JOIN (SELECT DISTINCT upload_id, sent_at, sender FROM sheet_uploads) USING (upload_id)
    WHERE mg IS NOT NULL
    GROUP BY mg, upload_id, sent_at, sender
), changes AS (
    FROM statements
    QUALIFY lines IS DISTINCT FROM lag(lines) OVER (PARTITION BY mg ORDER BY sent_at, upload_id)
)
SELECT mg, (row_number() OVER in_time)::INTEGER AS version_no, upload_id, sender,
       len(lines) AS n_lines, sent_at AS valid_from, lead(sent_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY mg ORDER BY sent_at, upload_id)
