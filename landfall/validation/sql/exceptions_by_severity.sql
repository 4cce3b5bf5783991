SELECT severity, count(*) AS exception_count FROM placed_exceptions GROUP BY severity
