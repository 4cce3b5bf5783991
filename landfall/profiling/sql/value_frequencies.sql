-- The records, and those before the rehearsal, for each field and non-blank value.
SELECT entity, field AS column_name, value, count(*) AS records, count(*) FILTER (early) AS early_records
FROM staged_cells
WHERE value IS NOT NULL
GROUP BY ALL
