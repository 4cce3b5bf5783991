-- Each loaded order once for its customer and once for its product, with that parent's problem if it has one.
SELECT *,
       CASE WHEN [entity, natural_key] NOT IN (SELECT [entity, natural_key] FROM dedupe_keep_last) THEN 'missing'
            WHEN [entity, natural_key] IN (SELECT [entity, natural_key] FROM target_violations WHERE severity = 'ERROR')
                THEN 'invalid' END AS problem
FROM (SELECT *, unnest(['customers', 'products']) AS entity, unnest([customer_id, product_id]) AS natural_key
    FROM fact_orders)
