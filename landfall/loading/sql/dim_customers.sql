SELECT surrogate_key AS customer_key, customer_id, first_name, last_name, email, phone, country, signup_date, segment,
       credit_limit
FROM conformed_records JOIN surrogate_keys USING (entity, natural_key)
WHERE entity = 'customers' AND survives
