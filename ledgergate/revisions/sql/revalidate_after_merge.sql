-- uses: group_scorecard, merge_uploads
SELECT mg, upload_id, b.failed_checks AS failed_before, a.failed_checks AS failed_after,
       b.n_valid AS n_valid_before, a.n_valid AS n_valid_after,
       CASE WHEN b.mg IS NULL THEN 'new'
            WHEN failed_before = '' AND failed_after = '' THEN 'clean'
            WHEN failed_after = '' THEN 'fixed'
            WHEN failed_before = '' THEN 'broken'
            ELSE 'failing' END AS change
FROM (WITH map_lines AS (SELECT * EXCLUDE (upload_id) FROM merge_uploads)
      FROM ({{group_scorecard}})) a
JOIN (SELECT DISTINCT mg, upload_id FROM winning_lines) USING (mg)
LEFT JOIN group_scorecard b USING (mg)
