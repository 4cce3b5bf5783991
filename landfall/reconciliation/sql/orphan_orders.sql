SELECT order_id, customer_id FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
