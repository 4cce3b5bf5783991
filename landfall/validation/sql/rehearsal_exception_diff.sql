SELECT entity, natural_key, rule_id, severity,
       CASE WHEN earlier AND later THEN 'persisting'
            WHEN earlier THEN 'fixed'
            WHEN [entity, natural_key] IN (SELECT [entity, natural_key] FROM record_fates WHERE rehearsed)
                THEN 'regressed'
            ELSE 'new' END AS outcome
FROM (
    SELECT entity, natural_key, rule_id, severity,
           bool_or(rehearsed AND broken_in_rehearsal) AS earlier, bool_or(survives AND broken) AS later
    FROM record_violations
    GROUP BY ALL
)
WHERE earlier OR later
