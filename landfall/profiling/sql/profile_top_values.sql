SELECT entity, column_name, (row_number() OVER (own ORDER BY records DESC, value))::INTEGER AS value_rank,
       value AS field_value, records AS record_count, records / sum(records) OVER own AS share
FROM value_frequencies
WINDOW own AS (PARTITION BY entity, column_name)
QUALIFY value_rank <= 10
