SELECT count(*) AS orphan_orders FROM orphan_orders
