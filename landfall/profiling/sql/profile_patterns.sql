SELECT entity, column_name,
       value.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]+', 'A', 'g').regexp_replace('[a-z]+', 'a', 'g')
            .regexp_replace('[^[:ascii:]]+', 'x', 'g') AS shape,
       sum(records)::BIGINT AS record_count, count(*) AS distinct_values, min(value) AS example
FROM value_frequencies
GROUP BY 1, 2, 3
