SELECT if(errors = 0, 'GO', 'NO-GO') AS verdict, *
FROM (
    SELECT count(*) FILTER (severity = 'ERROR') AS errors, count(*) FILTER (severity = 'WARN') AS warnings
    FROM placed_exceptions
)
