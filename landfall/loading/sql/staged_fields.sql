-- Every staged field and its place in its table.
SELECT entity, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS ordinal
FROM (VALUES
    ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'phone', 'country', 'signup_date', 'segment',
                   'credit_limit']),
    ('products', ['product_id', 'product_name', 'category', 'unit_price', 'currency', 'active', 'launch_date']),
    ('orders', ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'unit_price', 'discount_pct',
                'status'])
) AS listed(entity, names)
