WITH findings AS (
    SELECT entity, rule_id, true AS is_exception,
           (SELECT bool_and(is_closed) FROM tickets
            WHERE [entity, natural_key, rule_id]
                IS NOT DISTINCT FROM [raised.entity, raised.natural_key, raised.rule_id]
           ) AS is_closed
    FROM placed_exceptions AS raised
    WHERE severity = 'ERROR'
    UNION ALL
    SELECT entity, rule_id, false, is_closed FROM tickets WHERE is_blocking
)
SELECT entity, rule_id, count(*) FILTER (is_exception) AS error_exceptions,
       count(*) FILTER (is_closed IS NULL) AS untracked_errors,
       count(*) FILTER (is_exception AND is_closed) AS closed_but_failing,
       count(*) FILTER (NOT is_exception AND NOT is_closed) AS open_error_defects,
       if(untracked_errors + open_error_defects = 0, 'GO', 'NO-GO') AS gate
FROM findings
GROUP BY entity, rule_id
