WITH sizes(table_name, numbered, row_counts) AS (
    SELECT 'stg_' || entity, false, [count(*) FILTER (early), count(accepted)]
    FROM entities LEFT JOIN record_fates USING (entity) GROUP BY entity
    UNION ALL
    SELECT if(entity = 'orders', 'fact_', 'dim_') || entity, true,
           [count(*) FILTER (rehearsed), count(*) FILTER (survives)]
    FROM entities LEFT JOIN record_fates USING (entity) GROUP BY entity
    UNION ALL
    SELECT 'exceptions', true, [
        (SELECT count(*) FROM record_fates WHERE early AND NOT accepted)
            + (SELECT count(*) FROM record_violations WHERE rehearsed AND broken_in_rehearsal),
        (SELECT count(*) FROM placed_exceptions)]
    UNION ALL
    SELECT 'run_log', false, [15, 15]
)
SELECT run_no, table_name, row_count, CASE WHEN numbered THEN nullif(row_count, 0) END AS max_key
FROM (SELECT *, unnest([1, 2]) AS run_no, unnest(row_counts) AS row_count FROM sizes)
