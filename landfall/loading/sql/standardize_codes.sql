SELECT field, coalesce(value, '') AS source_value, text_value AS standard_value, known_code IS NOT NULL AS known,
       count(*) AS record_count
FROM read_cells
WHERE field IN ('country', 'segment', 'status', 'currency', 'active')
GROUP BY ALL
