-- The usable rows of the code table: one canonical value per code set and lower-cased synonym.
SELECT code_set,
       lower(regexp_replace(synonym, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS spelling,
       min(canonical) AS canonical
FROM code_synonyms
WHERE canonical IS NOT NULL AND spelling <> ''
GROUP BY ALL
