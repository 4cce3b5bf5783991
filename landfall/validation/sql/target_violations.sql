SELECT entity, natural_key, rule_id, severity, field, bad_value FROM record_violations WHERE survives AND broken
