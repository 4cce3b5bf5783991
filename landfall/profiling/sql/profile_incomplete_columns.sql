SELECT entity, column_name, null_blank, populated_pct FROM profile_report WHERE populated_pct < 100
