SELECT _source_file, _source_row, quantity, unit_price, discount_pct, gross_amount, net_amount
FROM conformed_records
WHERE entity = 'orders'
