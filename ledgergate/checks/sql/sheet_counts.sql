-- uses: sheet_verdicts
SELECT COLUMNS('^n_') FROM sheet_verdicts
