WITH measures AS (
    SELECT order_id, unnest(['quantity', 'unit_price']) AS field, product_id,
           unnest([quantity::DOUBLE, unit_price]) AS observed_value
    FROM fact_orders
), peers AS (
    SELECT field, product_id, list(observed_value ORDER BY observed_value)[(count(*) + 1) // 2] AS median_value,
           count(*) AS peer_count
    FROM measures
    WHERE observed_value > 0
    GROUP BY field, product_id
)
SELECT * FROM measures JOIN peers USING (field, product_id)
WHERE peer_count >= 5 AND observed_value >= 50 * median_value
