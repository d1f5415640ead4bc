-- uses: validation_report
SELECT relation_type, right_key3, left_key3, right_key2, left_key2, right_key1, left_key1, left_id,
       right_id
FROM validation_report
WHERE error_columns = repeat('-', 16)
