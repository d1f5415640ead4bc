-- uses: upload_records
SELECT upload_id, sent_at, sender, n_deliveries,
       count(*) FILTER (r.status = 'loaded') AS n_loaded,
       count(*) FILTER (r.status = 'malformed') AS n_malformed,
       count(*) FILTER (r.status = 'too_long') AS n_too_long,
       CASE WHEN count(r.status) = 0 THEN 'empty'
            WHEN n_loaded = count(r.status) THEN 'loaded'
            WHEN n_loaded = 0 THEN 'rejected'
            ELSE 'partial' END AS status
FROM (SELECT upload_id, sent_at, sender, count(*) AS n_deliveries FROM sheet_uploads GROUP BY ALL)
LEFT JOIN upload_records r USING (upload_id)
GROUP BY upload_id, sent_at, sender, n_deliveries
