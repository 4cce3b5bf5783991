SELECT count(*) AS completed_orders, coalesce(sum(net_amount), 0) AS completed_net
FROM fact_orders WHERE status = 'COMPLETED'
