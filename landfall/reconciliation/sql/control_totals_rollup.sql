SELECT (3 - bit_count(grouping(currency, order_month, status)))::INTEGER AS depth, currency, order_month, status,
       count(*) AS order_count, coalesce(sum(gross_amount), 0) AS gross_amount,
       coalesce(sum(net_amount), 0) AS net_amount
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM fact_orders)
LEFT JOIN dim_products USING (product_id)
GROUP BY ROLLUP (currency, order_month, status)
