WITH counts AS (
    SELECT staged_fields.entity, column_name, value, count(*) FILTER (early) AS a, count(*) FILTER (NOT early) AS b
    FROM staged_fields LEFT JOIN staged_cells ON staged_cells.entity = staged_fields.entity AND field = column_name
    GROUP BY 1, 2, 3
), sized AS (
    SELECT *, (sum(a) OVER own)::BIGINT AS early_rows, (sum(b) OVER own)::BIGINT AS late_rows
    FROM counts
    WINDOW own AS (PARTITION BY entity, column_name)
)
SELECT entity, column_name, early_rows, late_rows,
       sum(if(value IS NULL, a, 0))::BIGINT AS early_blank, sum(if(value IS NULL, b, 0))::BIGINT AS late_blank,
       count(value) FILTER (a = 0) AS new_values, count(value) FILTER (b = 0) AS vanished_values,
       sum(abs(a / nullif(early_rows, 0) - b / nullif(late_rows, 0))) / 2 AS drift
FROM sized
GROUP BY 1, 2, 3, 4
