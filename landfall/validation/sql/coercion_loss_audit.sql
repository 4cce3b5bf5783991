SELECT entity, natural_key, field,
       CASE WHEN field LIKE '%date' AND date_value IS NULL
              OR field IN ('credit_limit', 'unit_price') AND number_value IS NULL
              OR field = 'quantity' AND integer_value IS NULL
              OR field = 'status' AND known_code IS NULL THEN 'nulled'
            WHEN field = 'discount_pct' AND number_value IS NULL OR field = 'active' AND known_code IS NULL
                THEN 'defaulted'
            WHEN field = 'quantity' AND integer_value <> number_value THEN 'truncated' END AS loss,
       value AS source_value,
       [entity, natural_key, field] IN (SELECT [entity, natural_key, field] FROM target_violations) AS reported
FROM read_cells JOIN record_fates USING (entity, _source_file, _source_row)
WHERE survives AND value IS NOT NULL AND loss IS NOT NULL
