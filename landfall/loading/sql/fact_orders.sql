SELECT surrogate_key AS order_key, order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct,
       gross_amount, net_amount, status
FROM conformed_records JOIN surrogate_keys USING (entity, natural_key)
WHERE entity = 'orders' AND survives
