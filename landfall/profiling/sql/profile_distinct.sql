SELECT entity, column_name, distinct_values FROM profile_report
