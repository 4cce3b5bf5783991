SELECT *, row_number() OVER (PARTITION BY entity ORDER BY order_count DESC, completed_net DESC, natural_key)
    AS repair_rank
FROM (
    SELECT entity, natural_key, problem, count(*) AS order_count,
           coalesce(sum(net_amount) FILTER (status = 'COMPLETED'), 0) AS completed_net,
           max(order_date) AS last_order_date
    FROM order_parents
    WHERE problem IS NOT NULL
    GROUP BY ALL
)
