WITH stripped AS (
    SELECT [mg, ac, preferred, gl, dflt, amt_rec] AS stored,
           [nullif(trim(value, ' ' || chr(9) || chr(160)), '') FOR value IN stored] AS v,
           [CASE WHEN regexp_full_match(value, '1|[yY][eE][sS]') THEN 'Yes'
                 WHEN regexp_full_match(value, '0|[nN][oO]') THEN 'No' ELSE value END
            FOR value IN v] AS flags,
           translate(v[1], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals,
           if(length(v[4]) < 10, lpad(v[4], 10, '0'), v[4]) AS filled
    FROM map_lines
), repaired AS (
    SELECT stored,
           if(EXISTS (FROM commodity_codes WHERE uniquename = capitals)
              AND NOT EXISTS (FROM commodity_codes WHERE uniquename = v[1]), capitals, v[1]) AS mg,
           v[2] AS ac, flags[3] AS preferred,
           if(EXISTS (FROM ledger_accounts WHERE saknr = filled)
              AND NOT EXISTS (FROM ledger_accounts WHERE saknr = v[4]), filled, v[4]) AS gl,
           flags[5] AS dflt, flags[6] AS amt_rec
    FROM stripped
)
SELECT mg, ac, preferred, gl, dflt, amt_rec, count(*) AS n_lines,
       count(*) FILTER (to_json(stored) <> to_json([mg, ac, preferred, gl, dflt, amt_rec]))
           AS n_changed
FROM repaired
GROUP BY mg, ac, preferred, gl, dflt, amt_rec
