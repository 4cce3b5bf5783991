-- Key rejects and the violations of survivors, each with the record that it came from.
SELECT *, true AS is_reject, 0 AS rule_no FROM reject_missing_key
UNION ALL
SELECT entity, _source_file, _source_row, natural_key, rule_id, severity, field, bad_value, false, rule_no
FROM record_violations
WHERE survives AND broken
