SELECT entity, file_name, wave, declared_rows, coalesce(landed, 0) AS landed_rows,
       CASE WHEN manifest_id IS NULL THEN 'undeclared' WHEN landed_rows = declared_rows THEN 'complete'
            WHEN landed IS NULL THEN 'missing' WHEN declared_rows IS NULL THEN 'uncounted'
            WHEN landed < declared_rows THEN 'short' ELSE 'over' END AS outcome
FROM latest_declarations
FULL JOIN (SELECT entity, _source_file AS file_name, count(*) AS landed FROM record_fates GROUP BY ALL)
    USING (entity, file_name)
