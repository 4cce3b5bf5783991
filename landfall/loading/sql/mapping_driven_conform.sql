-- Defaults are cast directly, which holds for plainly written numbers and ISO dates.
SELECT mapping_id, natural_key, target_table, target_field,
       CASE conversion WHEN 'text' THEN coalesce(value, fallback)
                       WHEN 'lower' THEN lower(coalesce(value, fallback))
                       WHEN 'upper' THEN upper(coalesce(value, fallback))
                       WHEN 'code_keep' THEN coalesce(own.canonical, value, other.canonical, fallback)
                       WHEN 'code_strict' THEN coalesce(own.canonical, other.canonical) END AS text_value,
       CASE conversion WHEN 'number' THEN coalesce(number_value, try_cast(fallback AS DOUBLE))
                       WHEN 'integer' THEN coalesce(integer_value, trunc(try_cast(fallback AS DOUBLE)))
                       WHEN 'flag' THEN if(lower(value) IN ('y', 'yes', '1', 'true'), 1, 0) END AS number_value,
       CASE conversion WHEN 'date' THEN coalesce(date_value, try_cast(fallback AS DATE)) END AS date_value
FROM read_cells
JOIN record_fates USING (entity, _source_file, _source_row)
JOIN (SELECT *, source_field AS field, nullif(trim(default_value), '') AS fallback FROM field_mappings) AS mapped
    USING (entity, field)
LEFT JOIN code_spellings AS own ON own.code_set = mapped.code_set AND own.spelling = lower(value)
LEFT JOIN code_spellings AS other ON other.code_set = mapped.code_set AND other.spelling = lower(fallback)
WHERE survives
  AND conversion IN ('text', 'lower', 'upper', 'code_keep', 'code_strict', 'number', 'integer', 'flag', 'date')
