-- uses: shown_lines
SELECT *,
       CASE preferred WHEN 'Yes' THEN '1' WHEN 'No' THEN '0' ELSE preferred END AS preferred_code,
       CASE dflt WHEN 'Yes' THEN '1' WHEN 'No' THEN '0' ELSE dflt END AS dflt_code
FROM shown_lines
