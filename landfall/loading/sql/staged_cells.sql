-- One row per staged record and field, with its trimmed value and whether it landed before the rehearsal.
SELECT *,
       nullif(regexp_replace(raw_value, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '')
           AS value,
       _loaded_at < TIMESTAMPTZ '2026-06-15 00:00:00+00' AS early
FROM (
    SELECT 'customers' AS entity, * FROM stg_customers UNPIVOT INCLUDE NULLS (raw_value FOR field IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'products', * FROM stg_products UNPIVOT INCLUDE NULLS (raw_value FOR field IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'orders', * FROM stg_orders UNPIVOT INCLUDE NULLS (raw_value FOR field IN (COLUMNS('^[^_]')))
)
