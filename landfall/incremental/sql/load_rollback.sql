WITH records AS (
    SELECT *, NOT early AND _loaded_at < TIMESTAMPTZ '2026-06-18 00:00:00+00' AS faulty FROM record_fates WHERE accepted
)
SELECT entity, natural_key, surrogate_key, if(bool_and(faulty), 'deleted', 'restored') AS outcome,
       last(_source_file ORDER BY _source_file, _source_row) FILTER (NOT faulty) AS _source_file,
       last(_source_row ORDER BY _source_file, _source_row) FILTER (NOT faulty) AS _source_row
FROM records JOIN surrogate_keys USING (entity, natural_key)
GROUP BY entity, natural_key, surrogate_key
HAVING bool_or(survives AND faulty)
