SELECT segment, category, currency, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (order_id IN (SELECT natural_key FROM validate_orders WHERE severity = 'ERROR')) AS error_orders,
       coalesce(sum(net_amount), 0) AS net_amount
FROM fact_orders LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
WHERE status = 'COMPLETED'
GROUP BY segment, category, currency
