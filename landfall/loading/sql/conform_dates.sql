SELECT entity, _source_file, _source_row, date_value AS parsed_date,
       CASE WHEN value IS NULL THEN 'blank' WHEN date_value IS NULL THEN 'invalid' ELSE form END AS date_form,
       coalesce(form LIKE '%Y' AND try_cast(strftime(date_value, '%Y-%d-%m') AS DATE) <> date_value, false) AS ambiguous
FROM read_cells
WHERE field IN ('signup_date', 'launch_date', 'order_date')
