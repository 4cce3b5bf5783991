-- The run log without the times at which its rows were written.
SELECT 'RUN-20260620-120000' AS run_id,
       unnest(['profile', 'load_staging', 'transform', 'transform', 'validate']) AS step, entity,
       unnest(['source_rows', 'rows_loaded', 'target_rows', 'skipped_rows', 'exceptions']) AS metric,
       unnest([staging_rows, staging_rows, target_rows, key_rejects, rule_exceptions])::DOUBLE AS metric_value
FROM migration_resume
