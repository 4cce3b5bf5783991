SELECT entity, column_name, min_len, max_len FROM profile_report
