SELECT target_version, orders[1] AS source_orders, target_orders, nets[1] AS source_net, target_net,
       source_net - target_net AS difference, difference = 0 AS totals_match
FROM (
    SELECT *, unnest(['final', 'rehearsal']) AS target_version, unnest(orders) AS target_orders,
           unnest(nets) AS target_net
    FROM (
        SELECT [count(*) FILTER (survives), count(*) FILTER (rehearsed)] AS orders,
               [coalesce(sum(net_amount) FILTER (survives), 0), coalesce(sum(net_amount) FILTER (rehearsed), 0)] AS nets
        FROM conformed_records
        WHERE status = 'COMPLETED'
    )
)
