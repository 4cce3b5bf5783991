SELECT entity, _source_file, _source_row, natural_key, upper(entity[1]) || '-PK-01' AS rule_id, 'ERROR' AS severity,
       string_agg(field, '/' ORDER BY field <> 'order_id', field) AS field,
       string_agg(coalesce(if(entity = 'orders', value, raw_value), 'None'), '/' ORDER BY field <> 'order_id', field)
           AS bad_value
FROM record_fates JOIN staged_cells USING (entity, _source_file, _source_row)
WHERE NOT accepted AND field IN ('order_id', 'customer_id', 'product_id')
GROUP BY entity, _source_file, _source_row, natural_key
