SELECT entity, staging_rows, target_rows, target_rows AS max_key, key_rejects, exception_count AS rule_exceptions,
       5::BIGINT AS log_rows
FROM recon_row_counts JOIN exceptions_by_entity USING (entity)
