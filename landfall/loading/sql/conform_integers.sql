SELECT *, coalesce(trunc(number_value) <> number_value, false) AS truncated
FROM conform_numbers WHERE field = 'quantity'
