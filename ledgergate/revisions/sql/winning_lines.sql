-- Each restated group's lines from its latest upload.
-- uses: load_sheet_csv
SELECT mg, ac, preferred, gl, dflt, amt_rec, upload_id, sent_at
FROM load_sheet_csv
JOIN (SELECT DISTINCT upload_id, sent_at FROM sheet_uploads) USING (upload_id)
WHERE mg IS NOT NULL
QUALIFY rank() OVER (PARTITION BY mg ORDER BY sent_at DESC, upload_id DESC) = 1
