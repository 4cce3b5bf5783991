SELECT * FROM extract_manifest QUALIFY row_number() OVER (PARTITION BY entity, file_name ORDER BY manifest_id DESC) = 1
