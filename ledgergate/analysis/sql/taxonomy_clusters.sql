WITH RECURSIVE spokes AS (
    SELECT DISTINCT mg, min(mg) OVER (PARTITION BY gt_code) AS hub
    FROM mg_gt
    WHERE mg IS NOT NULL AND gt_code IS NOT NULL
), edges AS (
    SELECT mg AS a, hub AS b FROM spokes UNION SELECT hub, mg FROM spokes
), reach AS (
    SELECT mg, mg AS reached FROM mg_gt WHERE mg IS NOT NULL
    UNION SELECT mg, b FROM reach JOIN edges ON a = reached
), members AS (
    SELECT mg, min(reached) AS cluster_id FROM reach GROUP BY mg
)
SELECT *
FROM members
JOIN (SELECT cluster_id, count(DISTINCT mg) AS n_groups, count(DISTINCT gt_code) AS n_codes
      FROM members JOIN mg_gt USING (mg)
      GROUP BY cluster_id) USING (cluster_id)
