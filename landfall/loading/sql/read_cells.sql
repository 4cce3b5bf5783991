-- The staged cells with all their readings and, for code fields, the standard value.
SELECT *,
       CASE WHEN field = 'country' AND lower(value) IN ('usa', 'us', 'united states') THEN 'USA'
            WHEN field = 'country' AND lower(value) IN ('uk', 'united kingdom') THEN 'UK'
            WHEN field = 'country' AND lower(value) IN ('spain', 'china', 'india', 'brazil', 'mexico', 'canada')
              OR field = 'segment' AND lower(value) IN ('enterprise', 'consumer')
                  THEN upper(value[1]) || lower(value[2:])
            WHEN field = 'segment' AND lower(value) = 'smb'
              OR field = 'status' AND lower(value) IN ('completed', 'shipped', 'cancelled', 'pending', 'returned')
              OR field = 'currency' AND upper(value) IN ('USD', 'EUR', 'GBP') THEN upper(value)
            WHEN field = 'active' AND lower(value) IN ('y', 'yes', '1', 'true') THEN '1'
            WHEN field = 'active' AND lower(value) IN ('n', 'no', '0', 'false') THEN '0' END AS known_code,
       CASE field WHEN 'status' THEN known_code
                  WHEN 'active' THEN coalesce(known_code, '0')
                  WHEN 'currency' THEN upper(value)
                  WHEN 'email' THEN lower(value)
                  ELSE coalesce(known_code, value) END AS text_value
FROM staged_cells LEFT JOIN value_readings USING (value)
