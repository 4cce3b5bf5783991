-- The tracker once it is up to date, without the ids that new tickets get.
WITH judged AS (
    SELECT *,
           CASE WHEN entity IS NULL OR rule_id IS NULL THEN 'kept'
                WHEN is_closed <> EXISTS (
                    SELECT 1 FROM placed_exceptions
                    WHERE entity = tickets.entity AND rule_id = tickets.rule_id
                      AND natural_key IS NOT DISTINCT FROM tickets.natural_key) THEN 'kept'
                WHEN is_closed THEN 'reopened' ELSE 'closed' END AS merge_outcome
    FROM tickets
)
SELECT defect_id AS prior_id, entity, natural_key, rule_id,
       CASE merge_outcome WHEN 'kept' THEN status WHEN 'closed' THEN 'Closed' ELSE 'Open' END AS status, date_raised,
       CASE merge_outcome WHEN 'kept' THEN date_resolved
       WHEN 'closed' THEN DATE '2026-06-20' END AS date_resolved, merge_outcome
FROM judged
UNION ALL
SELECT NULL, *, 'Open', DATE '2026-06-20', NULL, 'raised'
FROM (
    SELECT entity, natural_key, rule_id FROM placed_exceptions WHERE severity = 'ERROR'
    EXCEPT
    SELECT entity, natural_key, rule_id FROM tickets
)
