-- The sheet with its two recodable flags in words.
SELECT * REPLACE (
    CASE preferred WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE preferred END AS preferred,
    CASE dflt WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE dflt END AS dflt)
FROM map_lines
