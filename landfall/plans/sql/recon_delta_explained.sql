SELECT target_version, entity, count(accepted) AS staging_rows, count(*) FILTER (NOT accepted) AS rejected_rows,
       count(*) FILTER (accepted AND NOT survives) AS superseded_rows,
       count(*) FILTER (if(target_version = 'final', survives, rehearsed)) AS target_rows,
       staging_rows - rejected_rows - superseded_rows - target_rows AS unexplained_rows,
       unexplained_rows = 0 AS balanced
FROM (SELECT entity, unnest(['final', 'rehearsal']) AS target_version FROM entities)
LEFT JOIN record_fates USING (entity)
GROUP BY target_version, entity
