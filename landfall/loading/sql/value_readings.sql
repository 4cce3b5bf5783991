-- Each distinct trimmed value read as a number, an integer and a date.
WITH shaped AS (
    SELECT value,
           regexp_replace(regexp_replace(value, '(\d)_(\d)', '\1\2', 'g'), '(\d)_(\d)', '\1\2', 'g') AS joined,
           regexp_split_to_array(value, '[-/]') AS parts,
           CASE WHEN regexp_full_match(value, '\d{4}-\d\d?-\d\d?') THEN 'Y-M-D'
                WHEN regexp_full_match(value, '\d{4}/\d\d?/\d\d?') THEN 'Y/M/D'
                WHEN regexp_full_match(value, '\d\d?/\d\d?/\d{4}') THEN 'M/D/Y'
                WHEN regexp_full_match(value, '\d\d?-\d\d?-\d{4}') THEN 'D-M-Y' END AS form
    FROM (SELECT DISTINCT value FROM staged_cells)
), converted AS (
    SELECT value, form,
           CASE WHEN regexp_full_match(joined, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(joined AS DOUBLE) END AS number,
           parts[(strpos(form, 'Y') + 1) // 2] || '-' || parts[(strpos(form, 'M') + 1) // 2] || '-'
               || parts[(strpos(form, 'D') + 1) // 2] AS iso
    FROM shaped
)
SELECT value, form,
       CASE WHEN isfinite(number) THEN number END AS number_value,
       try_cast(trunc(number) AS BIGINT) AS integer_value,
       CASE WHEN iso NOT LIKE '0000%' THEN try_cast(iso AS DATE) END AS date_value
FROM converted
