-- uses: upload_load_audit
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, coalesce(sender, '(unknown)') AS sender,
       count(*) AS n_uploads, sum(n_loaded)::BIGINT AS n_loaded,
       sum(n_malformed + n_too_long)::BIGINT AS n_rejected
FROM upload_load_audit
GROUP BY 1, 2
