SELECT row_number() OVER (ORDER BY severity, entity, rule_id, exception_id) AS report_row,
       * EXCLUDE (exception_id, run_id)
           REPLACE (nullif(bad_value, '') AS bad_value, detected_at::VARCHAR AS detected_at)
FROM exception_log
