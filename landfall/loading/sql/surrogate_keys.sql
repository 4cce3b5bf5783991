SELECT entity, natural_key, row_number() OVER (PARTITION BY entity ORDER BY first_file, first_row) AS surrogate_key
FROM dedupe_keep_last
