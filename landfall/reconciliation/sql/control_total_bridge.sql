SELECT component, count(entity) AS record_count, coalesce(sum(net_amount), 0) AS net_amount
FROM (SELECT unnest(['rejected', 'superseded', 'error', 'warning', 'clean']) AS component)
LEFT JOIN (SELECT * FROM record_outcomes WHERE status = 'COMPLETED') USING (component)
GROUP BY component
