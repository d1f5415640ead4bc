-- uses: upload_records
SELECT * EXCLUDE (status) FROM upload_records WHERE status = 'loaded'
