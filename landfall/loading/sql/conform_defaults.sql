SELECT entity, _source_file, _source_row, field, raw_value, 0::DOUBLE AS default_value,
       CASE WHEN value IS NULL THEN 'blank' ELSE 'invalid' END AS reason
FROM read_cells
WHERE field = 'discount_pct' AND number_value IS NULL
