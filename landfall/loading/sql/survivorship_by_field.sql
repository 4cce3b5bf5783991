WITH recovered AS (
    SELECT natural_key AS customer_id,
           (count(DISTINCT field) - count(*) FILTER (survives))::INTEGER AS recovered_fields
    FROM conformed_cells
    WHERE entity = 'customers' AND conformed IS NOT NULL
    GROUP BY ALL
), best AS (
    SELECT customer_id,
           arg_max(COLUMNS(['first_name', 'last_name', 'email', 'phone', 'country', 'signup_date', 'segment',
                            'credit_limit']), (_source_file, _source_row))
    FROM conformed_records
    WHERE entity = 'customers' AND accepted
    GROUP BY customer_id
)
SELECT * FROM best JOIN recovered USING (customer_id)
