SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct, gross_amount, net_amount,
       status,
       _source_file, _source_row,
       CASE WHEN early THEN 'kept' WHEN bool_or(rehearsed) OVER (PARTITION BY order_id) THEN 'replaced'
            ELSE 'inserted' END AS merge_outcome
FROM conformed_records
WHERE entity = 'orders'
QUALIFY survives
