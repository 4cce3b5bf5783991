-- Two addresses are one edit apart if they have the same text before and after one gap of at most one character.
WITH emails AS (
    SELECT email, count(*) AS customers, list(DISTINCT lower(last_name)) AS names
    FROM dim_customers
    WHERE customer_id NOT IN (SELECT natural_key FROM check_pattern)
    GROUP BY email
), gaps AS (
    SELECT email, left(email, place) AS head, unnest([substr(email, place + 1), substr(email, place + 2)]) AS tail
    FROM (SELECT email, unnest(range(length(email) + 1)) AS place FROM emails)
), pairs AS (
    SELECT DISTINCT a.email AS email_a, b.email AS email_b
    FROM gaps AS a JOIN gaps AS b USING (head, tail)
    WHERE a.email < b.email
)
SELECT email_a, email_b, a.customers AS customers_a, b.customers AS customers_b,
       list_has_any(a.names, b.names) AS same_last_name
FROM pairs JOIN emails AS a ON a.email = email_a JOIN emails AS b ON b.email = email_b
