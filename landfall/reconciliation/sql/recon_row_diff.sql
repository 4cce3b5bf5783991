WITH cells AS (
    SELECT entity, natural_key, survives, rehearsed, field, conformed FROM conformed_cells
    UNION ALL
    SELECT entity, natural_key, survives, rehearsed,
           unnest(['gross_amount', 'net_amount']), unnest([gross_amount, net_amount])::VARCHAR
    FROM conformed_records
    WHERE entity = 'orders' AND accepted
), fields AS (
    SELECT entity, natural_key, field, bool_or(rehearsed) AS existed,
           max(conformed) FILTER (survives) IS DISTINCT FROM max(conformed) FILTER (rehearsed) AS differs
    FROM cells
    GROUP BY ALL
)
SELECT entity, natural_key, if(existed, 'changed', 'added') AS outcome,
       if(existed, string_agg(field, ',' ORDER BY field), '') AS changed_columns
FROM fields
WHERE differs
GROUP BY entity, natural_key, existed
