SELECT entity, natural_key, rule_id, field, _source_file, _source_row, raw_value
FROM placed_exceptions JOIN staged_cells USING (entity, _source_file, _source_row, field)
WHERE NOT is_reject
