SELECT entity, _source_file, _source_row, field, number_value, integer_value,
       CASE WHEN value IS NULL THEN 'blank' WHEN number_value IS NULL THEN 'invalid' ELSE 'parsed' END AS outcome
FROM read_cells
WHERE field IN ('credit_limit', 'unit_price', 'quantity', 'discount_pct')
