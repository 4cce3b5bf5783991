WITH rules AS (
    SELECT entity, _source_file, first(rule_id ORDER BY raised DESC, rule_id) AS top_rule
    FROM (SELECT entity, _source_file, rule_id, count(*) AS raised FROM placed_exceptions GROUP BY ALL)
    GROUP BY ALL
)
SELECT entity, _source_file, count(*) AS staging_rows,
       count(*) FILTER (component = 'rejected') AS rejected_rows,
       count(*) FILTER (component = 'superseded') AS superseded_rows,
       count(*) FILTER (component = 'error') AS error_rows,
       count(*) FILTER (component = 'warning') AS warning_rows,
       count(*) FILTER (component = 'clean') AS clean_rows,
       (rejected_rows + error_rows) / staging_rows AS failure_rate, top_rule
FROM record_outcomes LEFT JOIN rules USING (entity, _source_file)
GROUP BY entity, _source_file, top_rule
