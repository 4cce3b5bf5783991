WITH numbers AS (
    SELECT staged_fields.entity, column_name, number_value AS x,
           row_number() OVER (own ORDER BY x NULLS LAST) AS place, count(x) OVER own AS n,
           greatest(max(abs(x)) OVER own, 1) AS scale
    FROM staged_fields
    LEFT JOIN conform_numbers ON conform_numbers.entity = staged_fields.entity AND field = column_name
    WHERE column_name IN ('credit_limit', 'unit_price', 'quantity', 'discount_pct')
    WINDOW own AS (PARTITION BY staged_fields.entity, column_name)
)
SELECT entity, column_name, n AS value_count, count(*) FILTER (x < 0) AS negative_values,
       count(*) FILTER (x = 0) AS zero_values,
       min(x) AS min_value, max(x) AS max_value, avg(x / scale) * scale AS mean_value,
       stddev_pop(x / scale) * scale AS std_dev,
       max(x) FILTER (place = ceil(n / 4)) AS p25, max(x) FILTER (place = ceil(n / 2)) AS p50,
       max(x) FILTER (place = ceil(3 * n / 4)) AS p75
FROM numbers
GROUP BY entity, column_name, n, scale
