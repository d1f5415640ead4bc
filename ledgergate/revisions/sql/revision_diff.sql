-- uses: merge_uploads
WITH both_sheets AS (
    SELECT mg, ac, gl, is_after, to_json([
        CASE preferred WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE preferred END,
        CASE dflt WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE dflt END, amt_rec])::TEXT AS flags
    FROM (SELECT *, false AS is_after FROM map_lines
          UNION ALL BY NAME SELECT *, true AS is_after FROM merge_uploads)
), triples AS (
    SELECT mg, ac, gl,
           coalesce(list(flags ORDER BY flags) FILTER (NOT is_after), []) AS old,
           coalesce(list(flags ORDER BY flags) FILTER (is_after), []) AS new
    FROM both_sheets
    GROUP BY ALL
)
SELECT mg, ac, gl,
       CASE WHEN len(old) = 0 THEN 'added' WHEN len(new) = 0 THEN 'removed'
            WHEN list_has_all(old, new) AND list_has_all(new, old) THEN 'recounted'
            ELSE 'changed' END AS change,
       len(old) AS n_before, len(new) AS n_after,
       (SELECT max(upload_id) FROM winning_lines w WHERE w.mg = t.mg) AS upload_id
FROM triples t
WHERE old <> new
