-- uses: winning_lines
SELECT * EXCLUDE (sent_at) FROM winning_lines
UNION ALL
SELECT *, NULL FROM map_lines ANTI JOIN winning_lines USING (mg)
