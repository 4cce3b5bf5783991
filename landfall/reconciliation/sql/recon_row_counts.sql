SELECT entity, count(accepted) AS staging_rows, count(*) FILTER (survives) AS target_rows,
       staging_rows - target_rows AS delta, if(delta = 0, 'balanced', 'dedup + rejected records') AS note
FROM entities LEFT JOIN record_fates USING (entity)
GROUP BY entity
