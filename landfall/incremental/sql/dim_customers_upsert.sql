WITH appearances AS (
    SELECT entity, natural_key, min((NOT early, _source_file, _source_row)) AS first_seen
    FROM record_fates
    WHERE entity = 'customers' AND accepted
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_seen) AS customer_key, dim_customers.* EXCLUDE (customer_key),
       CASE outcome WHEN 'added' THEN 'inserted' WHEN 'changed' THEN 'updated' ELSE 'unchanged' END AS merge_outcome
FROM dim_customers JOIN appearances ON natural_key = customer_id LEFT JOIN recon_row_diff USING (entity, natural_key)
