SELECT rule_id, severity, entity, count(*) AS exception_count,
       (row_number() OVER (ORDER BY count(*) DESC, rule_id))::INTEGER AS report_rank
FROM placed_exceptions
GROUP BY rule_id, severity, entity
