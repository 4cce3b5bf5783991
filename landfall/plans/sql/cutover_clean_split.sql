SELECT entity, natural_key,
       CASE WHEN rules IS NOT NULL THEN 'quarantine'
            WHEN entity = 'orders' AND natural_key IN (SELECT order_id FROM order_parents WHERE problem = 'invalid')
                THEN 'hold'
            ELSE 'release' END AS disposition,
       coalesce(rules, '') AS error_rules
FROM dedupe_keep_last
LEFT JOIN (
    SELECT entity, natural_key, string_agg(rule_id, ',' ORDER BY rule_id) AS rules
    FROM target_violations
    WHERE severity = 'ERROR'
    GROUP BY ALL
) USING (entity, natural_key)
