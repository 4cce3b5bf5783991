SELECT entity, count(*) FILTER (NOT is_reject) AS exception_count, count(*) FILTER (is_reject) AS key_rejects
FROM entities LEFT JOIN placed_exceptions USING (entity)
GROUP BY entity
UNION ALL
SELECT 'total', count(*), count(*) FILTER (is_reject) FROM placed_exceptions
