-- The distinct tracker rows with their text trimmed.
SELECT *, coalesce(lower(status) = 'closed', false) AS is_closed,
       coalesce(lower(severity) = 'error', false) AS is_blocking
FROM (
    SELECT DISTINCT defect_id, date_raised, date_resolved,
           nullif(regexp_replace(COLUMNS(['entity', 'natural_key', 'rule_id', 'severity', 'owner', 'status']),
                                 '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '')
    FROM defect_tracker
)
