SELECT row_number() OVER (
           ORDER BY NOT is_reject, entity_no, if(is_reject, 0, surrogate_key), _source_file, _source_row, rule_no
       ) AS exception_id,
       'RUN-20260620-120000' AS run_id, entity, natural_key, if(is_reject, _source_row, NULL) AS source_row,
       rule_id, severity, field, bad_value, message, TIMESTAMP '2026-06-20 12:00:00' AS detected_at
FROM placed_exceptions
JOIN entities USING (entity)
JOIN rule_messages USING (rule_id)
LEFT JOIN surrogate_keys USING (entity, natural_key)
