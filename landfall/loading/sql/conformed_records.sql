-- Each staged record with its fate and conformed values. Fields of other entities are null.
WITH wide AS (
    SELECT entity, _source_file, _source_row,
           max(text_value) FILTER (field = 'order_id') AS order_id,
           max(text_value) FILTER (field = 'customer_id') AS customer_id,
           max(text_value) FILTER (field = 'product_id') AS product_id,
           max(text_value) FILTER (field = 'first_name') AS first_name,
           max(text_value) FILTER (field = 'last_name') AS last_name,
           max(text_value) FILTER (field = 'email') AS email,
           max(text_value) FILTER (field = 'phone') AS phone,
           max(text_value) FILTER (field = 'country') AS country,
           max(date_value) FILTER (field = 'signup_date') AS signup_date,
           max(text_value) FILTER (field = 'segment') AS segment,
           max(number_value) FILTER (field = 'credit_limit') AS credit_limit,
           max(text_value) FILTER (field = 'product_name') AS product_name,
           max(text_value) FILTER (field = 'category') AS category,
           max(number_value) FILTER (field = 'unit_price') AS unit_price,
           max(text_value) FILTER (field = 'currency') AS currency,
           (max(text_value) FILTER (field = 'active'))::INTEGER AS active,
           max(date_value) FILTER (field = 'launch_date') AS launch_date,
           max(date_value) FILTER (field = 'order_date') AS order_date,
           max(integer_value) FILTER (field = 'quantity') AS quantity,
           max(coalesce(number_value, 0)) FILTER (field = 'discount_pct') AS discount_pct,
           max(text_value) FILTER (field = 'status') AS status
    FROM read_cells
    GROUP BY ALL
), priced AS (
    SELECT *, coalesce(quantity, 0)::DOUBLE * coalesce(unit_price, 0) AS gross FROM wide
)
SELECT * EXCLUDE (gross),
       try_cast(printf('%.2f', gross) AS DECIMAL(28, 2)) AS gross_amount,
       try_cast(printf('%.2f', gross * (1 - discount_pct / 100)) AS DECIMAL(28, 2)) AS net_amount
FROM priced JOIN record_fates USING (entity, _source_file, _source_row)
