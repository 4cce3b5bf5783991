SELECT entity, natural_key, count(*) AS record_count,
       first(_source_file ORDER BY _source_file, _source_row) AS first_file,
       first(_source_row ORDER BY _source_file, _source_row) AS first_row,
       max(_source_file) FILTER (survives) AS _source_file,
       max(_source_row) FILTER (survives) AS _source_row
FROM record_fates
WHERE accepted
GROUP BY entity, natural_key
