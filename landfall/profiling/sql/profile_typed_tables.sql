-- Each table's columns as text, each beside its type. A table without rows keeps one row that is not counted.
WITH tables AS (
    SELECT 'customer' AS table_name, present, {'kind': typeof(COLUMNS('^c_')), 'text': COLUMNS('^c_')::VARCHAR}
    FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM customer) ON true
    UNION ALL BY NAME
    SELECT 'supplier' AS table_name, present, {'kind': typeof(COLUMNS('^s_')), 'text': COLUMNS('^s_')::VARCHAR}
    FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM supplier) ON true
    UNION ALL BY NAME
    SELECT 'part' AS table_name, present, {'kind': typeof(COLUMNS('^p_')), 'text': COLUMNS('^p_')::VARCHAR}
    FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM part) ON true
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, present, {'kind': typeof(COLUMNS('^o_')), 'text': COLUMNS('^o_')::VARCHAR}
    FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM orders) ON true
    UNION ALL BY NAME
    SELECT 'lineitem' AS table_name, present, {'kind': typeof(COLUMNS('^l_')), 'text': COLUMNS('^l_')::VARCHAR}
    FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM lineitem) ON true
), cells AS (
    SELECT table_name, column_name, present, cell.kind = 'VARCHAR' AS is_text,
           CASE WHEN is_text THEN nullif(
                    regexp_replace(cell.text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '')
                WHEN cell.text = '-0.0' THEN '0.0' ELSE cell.text END AS value
    FROM tables UNPIVOT (cell FOR column_name IN (COLUMNS('^._')))
)
SELECT table_name, column_name, count(present) AS total_rows, count(value) AS populated,
       total_rows - populated AS null_blank,
       count(DISTINCT value) AS distinct_values,
       CASE WHEN is_text THEN coalesce(min(length(value)), 0)::INTEGER END AS min_len,
       CASE WHEN is_text THEN coalesce(max(length(value)), 0)::INTEGER END AS max_len
FROM cells
GROUP BY table_name, column_name, is_text
