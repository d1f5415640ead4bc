-- uses: valid_entries, merge_uploads
WITH old AS (
    SELECT bukrs, mg, gl FROM valid_entries
), new AS (
    WITH map_lines AS (SELECT * EXCLUDE (upload_id) FROM merge_uploads)
    SELECT bukrs, mg, gl FROM ({{valid_entries}})
)
SELECT *, gl || ':' || bukrs AS right_id, 'add' AS action FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT *, gl || ':' || bukrs, 'delete' FROM (FROM old EXCEPT FROM new)
