SELECT child.entity AS child_entity, child.column_name AS child_column,
       parent.entity AS parent_entity, parent.column_name AS parent_column,
       child_values, count(*) AS shared_values, count(*) / child_values AS containment,
       sum(child.records) / child_records AS record_coverage
FROM (
    SELECT *, count(*) OVER own AS child_values, sum(records) OVER own AS child_records
    FROM value_frequencies
    WINDOW own AS (PARTITION BY entity, column_name)
) AS child
JOIN value_frequencies AS parent ON parent.value = child.value AND parent.entity <> child.entity
GROUP BY 1, 2, 3, 4, child_values, child_records
