WITH counts AS (
    SELECT staged_fields.entity, column_name, count(value) AS populated,
           count(*) FILTER (lower(value) IN ('y', 'yes', '1', 'true', 'n', 'no', '0', 'false')) AS flag_values,
           count(*) FILTER (integer_value = number_value) AS integer_values,
           count(number_value) AS number_values, count(date_value) AS date_values
    FROM staged_fields LEFT JOIN read_cells ON read_cells.entity = staged_fields.entity AND field = column_name
    GROUP BY 1, 2
)
SELECT *,
       CASE WHEN populated = 0 THEN 'text'
            WHEN 20 * flag_values >= 19 * populated THEN 'flag'
            WHEN 20 * integer_values >= 19 * populated THEN 'integer'
            WHEN 20 * number_values >= 19 * populated THEN 'number' WHEN 20 * date_values >= 19 * populated THEN 'date'
            ELSE 'text' END AS suggested_type,
       populated - CASE suggested_type WHEN 'flag' THEN flag_values WHEN 'integer' THEN integer_values
                                       WHEN 'number' THEN number_values WHEN 'date' THEN date_values
                                       ELSE populated END AS misfits
FROM counts
