-- Each field of each accepted record, with its conformed value as text that is equal exactly for equal values.
SELECT entity, natural_key, _source_file, _source_row, survives, rehearsed, field,
       CASE WHEN field LIKE '%date' THEN date_value::VARCHAR
            WHEN field = 'quantity' THEN integer_value::VARCHAR
            WHEN field = 'discount_pct' THEN coalesce(nullif(number_value, 0), 0)::VARCHAR
            WHEN field IN ('credit_limit', 'unit_price') THEN if(number_value = 0, 0, number_value)::VARCHAR
            ELSE text_value END AS conformed
FROM read_cells JOIN record_fates USING (entity, _source_file, _source_row)
WHERE accepted
