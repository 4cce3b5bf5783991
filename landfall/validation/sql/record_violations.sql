-- The rules that each accepted record breaks, against the final dimensions and against the rehearsal's.
WITH parents AS (
    SELECT entity AS parent, natural_key AS id, bool_or(early) AS in_rehearsal
    FROM record_fates WHERE accepted GROUP BY ALL
), tests AS (
    SELECT entity, natural_key, _source_file, _source_row, survives, rehearsed,
           customer.in_rehearsal AS customer_early, product.in_rehearsal AS product_early,
           CASE entity
               WHEN 'customers' THEN [
                   ('C-EMAIL-01', 'ERROR', 'email', email,
                       email IS NULL OR regexp_matches(email, '[\t-\r\x1c-\x1f\x85\p{Z}]')
                       OR NOT regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')),
                   ('C-SEG-01', 'WARN', 'segment', segment,
                       coalesce(segment, '') NOT IN ('Enterprise', 'SMB', 'Consumer')),
                   ('C-CREDIT-01', 'WARN', 'credit_limit', NULL, credit_limit IS NULL),
                   ('C-CREDIT-02', 'ERROR', 'credit_limit', credit_limit::VARCHAR, credit_limit < 0),
                   ('C-DATE-01', 'WARN', 'signup_date', NULL, signup_date IS NULL),
                   ('C-DATE-02', 'ERROR', 'signup_date', signup_date::VARCHAR, signup_date > DATE '2026-06-20')]
               WHEN 'products' THEN [
                   ('P-PRICE-01', 'WARN', 'unit_price', NULL, unit_price IS NULL),
                   ('P-PRICE-02', 'ERROR', 'unit_price', unit_price::VARCHAR, unit_price < 0),
                   ('P-CCY-01', 'ERROR', 'currency', currency, coalesce(currency, '') NOT IN ('USD', 'EUR', 'GBP'))]
               ELSE [
                   ('O-FK-01', 'ERROR', 'customer_id', customer_id, customer.id IS NULL),
                   ('O-FK-02', 'ERROR', 'product_id', product_id, product.id IS NULL),
                   ('O-QTY-01', 'ERROR', 'quantity', quantity::VARCHAR, coalesce(quantity, 0) <= 0),
                   ('O-QTY-02', 'WARN', 'quantity', quantity::VARCHAR, quantity > 10000),
                   ('O-PRICE-01', 'ERROR', 'unit_price', unit_price::VARCHAR, coalesce(unit_price, 0) <= 0),
                   ('O-DISC-01', 'ERROR', 'discount_pct', discount_pct::VARCHAR, discount_pct NOT BETWEEN 0 AND 100),
                   ('O-STATUS-01', 'ERROR', 'status', NULL, status IS NULL),
                   ('O-DATE-01', 'WARN', 'order_date', NULL, order_date IS NULL)]
           END AS outcomes
    FROM conformed_records
    LEFT JOIN parents AS customer ON customer.parent = 'customers' AND customer.id = customer_id
    LEFT JOIN parents AS product ON product.parent = 'products' AND product.id = product_id
    WHERE accepted
)
SELECT entity, natural_key, _source_file, _source_row, survives, rehearsed, rule_no,
       test[1] AS rule_id, test[2] AS severity, test[3] AS field, coalesce(test[4], 'None') AS bad_value,
       test[5] AS broken,
       CASE test[1] WHEN 'O-FK-01' THEN customer_early IS NOT TRUE
                    WHEN 'O-FK-02' THEN product_early IS NOT TRUE
                    ELSE test[5] END AS broken_in_rehearsal
FROM (SELECT *, unnest(outcomes) AS test, generate_subscripts(outcomes, 1) AS rule_no FROM tests)
WHERE broken OR broken_in_rehearsal
