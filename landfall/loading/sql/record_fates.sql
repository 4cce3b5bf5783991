-- Each staged record: whether it is accepted, and whether it survives in the final run and in the rehearsal.
WITH records AS (
    SELECT entity, _source_file, _source_row, _loaded_at, early,
           max(value) FILTER (field = entity[:-2] || '_id') AS natural_key,
           bool_and(value IS NOT NULL) AS accepted
    FROM staged_cells
    WHERE field IN ('customer_id', 'product_id', 'order_id')
    GROUP BY ALL
)
SELECT *,
       accepted AND row_number() OVER (
           PARTITION BY entity, natural_key, accepted ORDER BY _source_file DESC, _source_row DESC) = 1 AS survives,
       accepted AND early AND row_number() OVER (
           PARTITION BY entity, natural_key, accepted, early ORDER BY _source_file DESC, _source_row DESC) = 1
               AS rehearsed
FROM records
