SELECT staged_fields.entity, column_name, ordinal, count(field) AS total_rows, count(value) AS populated,
       total_rows - populated AS null_blank,
       if(total_rows = 0, 0, printf('%.1f', 100::DOUBLE * populated / total_rows)::DOUBLE) AS populated_pct,
       count(DISTINCT value) AS distinct_values,
       coalesce(min(length(value)), 0)::INTEGER AS min_len, coalesce(max(length(value)), 0)::INTEGER AS max_len,
       coalesce(array_to_string(list(DISTINCT value ORDER BY value NULLS LAST)[:5], ', '), '') AS sample_values
FROM staged_fields LEFT JOIN staged_cells ON staged_cells.entity = staged_fields.entity AND field = column_name
GROUP BY 1, 2, 3
