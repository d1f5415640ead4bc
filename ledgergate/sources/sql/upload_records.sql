-- The non-empty records after each upload's header, with their status and unquoted values.
WITH pieces AS (
    SELECT upload_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT DISTINCT upload_id, string_split(body, chr(10)) AS parts FROM sheet_uploads)
), quoted AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
        PARTITION BY upload_id ORDER BY piece_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
    FROM pieces
), numbered AS (
    SELECT *, count(*) FILTER (quotes_before % 2 = 0) OVER (
        PARTITION BY upload_id ORDER BY piece_no) AS record_no
    FROM quoted
), records AS (
    SELECT upload_id, string_agg(piece, chr(10) ORDER BY piece_no) AS record
    FROM numbered
    WHERE record_no > 1
    GROUP BY upload_id, record_no
), cut AS (
    SELECT upload_id,
           regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*)){6}') AS well_formed,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS v
    FROM records
    WHERE record <> ''
)
SELECT upload_id, v[1] AS mg, v[2] AS ac, v[3] AS preferred, v[4] AS gl, v[5] AS dflt,
       v[6] AS amt_rec,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN greatest(length(v[1]), length(v[3]), length(v[5]), length(v[6])) > 10
                 OR length(v[2]) > 50 OR length(v[4]) > 15 THEN 'too_long'
            ELSE 'loaded' END AS status
FROM cut
