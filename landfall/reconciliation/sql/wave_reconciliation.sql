SELECT coalesce(wave, 'unassigned') AS wave, count(*) AS staging_rows,
       count(*) FILTER (component = 'rejected') AS rejected_rows,
       count(*) FILTER (component = 'superseded') AS superseded_rows,
       count(*) FILTER (survives) AS target_rows,
       coalesce(sum(errors), 0)::BIGINT AS errors, coalesce(sum(warnings), 0)::BIGINT AS warnings,
       coalesce(sum(net_amount) FILTER (survives AND status = 'COMPLETED'), 0) AS completed_net,
       if(sum(errors) > 0, 'NO-GO', 'GO') AS verdict
FROM record_outcomes
LEFT JOIN (SELECT entity, file_name AS _source_file, wave FROM latest_declarations) USING (entity, _source_file)
GROUP BY 1
