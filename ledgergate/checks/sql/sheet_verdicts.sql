-- The counts and verdicts of the stored sheet.
WITH sheets AS (SELECT 0 AS upload_id), sheet_lines AS (SELECT 0 AS upload_id, * FROM map_lines)
FROM ({{counts_by_sheet}})
