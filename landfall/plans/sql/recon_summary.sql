SELECT 'RUN-20260620-120000' AS run_id, *,
       (SELECT completed_net FROM recon_control_total) AS completed_net, (SELECT * FROM orphan_count) AS orphan_orders
FROM cutover_verdict
