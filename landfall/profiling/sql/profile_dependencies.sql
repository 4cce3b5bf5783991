WITH together AS (
    SELECT entity, a.field AS determinant, b.field AS dependent, a.value AS given, b.value, count(*) AS records
    FROM staged_cells AS a JOIN staged_cells AS b USING (entity, _source_file, _source_row)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
), per_value AS (
    SELECT entity, determinant, dependent, given, sum(records) AS seen, max(records) AS most, count(*) AS variants
    FROM together
    GROUP BY ALL
), field_pairs AS (
    SELECT entity, a.column_name AS determinant, b.column_name AS dependent
    FROM staged_fields AS a JOIN staged_fields AS b USING (entity)
    WHERE determinant <> dependent
)
SELECT entity, determinant, dependent, coalesce(sum(seen), 0)::BIGINT AS record_count, count(given) AS group_count,
       count(*) FILTER (variants > 1) AS conflicting_groups, coalesce(sum(seen - most), 0)::BIGINT AS violating_records,
       violating_records = 0 AS holds
FROM field_pairs LEFT JOIN per_value USING (entity, determinant, dependent)
GROUP BY entity, determinant, dependent
