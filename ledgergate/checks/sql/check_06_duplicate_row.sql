-- uses: enrich_mapping
SELECT mg, ac, preferred, gl, dflt, amt_rec,
       count(*) OVER (PARTITION BY mg, ac, preferred, gl, dflt, amt_rec) AS n_copies,
       if(n_copies > 1, 'Duplicate Row', '') AS c06
FROM enrich_mapping
