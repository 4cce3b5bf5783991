SELECT entity, column_name, sample_values FROM profile_report
