-- uses: shown_lines
SELECT DISTINCT * FROM shown_lines
