-- uses: winning_lines
SELECT * FROM winning_lines
