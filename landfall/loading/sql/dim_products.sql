SELECT surrogate_key AS product_key, product_id, product_name, category, unit_price, currency, active, launch_date
FROM conformed_records JOIN surrogate_keys USING (entity, natural_key)
WHERE entity = 'products' AND survives
