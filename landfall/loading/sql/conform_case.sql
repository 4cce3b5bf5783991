SELECT entity, _source_file, _source_row, field, value AS source_value, text_value AS clean_value
FROM read_cells
WHERE field IN ('email', 'currency') AND value <> text_value
