WITH reached AS (
    SELECT DISTINCT gt_code, mg, gl
    FROM mg_gt JOIN map_lines USING (mg)
    WHERE gt_code IS NOT NULL AND gl IS NOT NULL
      AND preferred IN ('Yes', '1') AND dflt IN ('Yes', '1')
)
SELECT gt_code, count(DISTINCT mg) AS n_groups, count(DISTINCT gl) AS n_ledgers,
       first(gl ORDER BY n DESC, gl) AS main_gl, max(n) AS n_main_groups
FROM (SELECT *, count(*) OVER (PARTITION BY gt_code, gl) AS n FROM reached)
GROUP BY gt_code
HAVING n_groups > 1 AND n_ledgers > 1
