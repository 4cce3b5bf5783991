-- Each staged record with its exception counts and the one thing that became of it.
SELECT *,
       CASE WHEN NOT accepted THEN 'rejected' WHEN NOT survives THEN 'superseded'
            WHEN errors > 0 THEN 'error' WHEN warnings > 0 THEN 'warning' ELSE 'clean' END AS component
FROM conformed_records
LEFT JOIN (
    SELECT entity, _source_file, _source_row,
           count(*) FILTER (severity = 'ERROR') AS errors, count(*) FILTER (severity = 'WARN') AS warnings
    FROM placed_exceptions
    GROUP BY ALL
) USING (entity, _source_file, _source_row)
