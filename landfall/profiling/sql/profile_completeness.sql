SELECT entity, column_name, total_rows, populated, null_blank, populated_pct FROM profile_report
