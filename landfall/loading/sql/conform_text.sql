SELECT entity, _source_file, _source_row, field, raw_value,
       CASE WHEN field IN ('email', 'currency') THEN text_value ELSE value END AS clean_value
FROM read_cells
WHERE clean_value IS DISTINCT FROM raw_value
