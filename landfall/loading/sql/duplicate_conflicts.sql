WITH fields AS (
    SELECT entity, natural_key, field,
           count(DISTINCT [conformed]) > 1 AS conflicting,
           bool_or(survives AND conformed IS NULL) AND count(conformed) > 0 AS lost,
           first(conformed ORDER BY _source_file, _source_row)
               IS DISTINCT FROM last(conformed ORDER BY _source_file, _source_row) AS moved
    FROM conformed_cells
    GROUP BY ALL
), records AS (
    SELECT entity, natural_key, list(conformed ORDER BY field) AS content
    FROM conformed_cells
    GROUP BY entity, natural_key, _source_file, _source_row
), repeated AS (
    SELECT entity, natural_key, count(*) AS record_count, count(DISTINCT content) AS version_count
    FROM records
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT entity, natural_key, record_count, version_count,
       coalesce(string_agg(field, ',' ORDER BY field) FILTER (conflicting), '') AS conflicting_fields,
       coalesce(string_agg(field, ',' ORDER BY field) FILTER (lost), '') AS lost_fields,
       bool_or(moved) AS first_differs
FROM repeated JOIN fields USING (entity, natural_key)
GROUP BY ALL
