-- Whether the rehearsal's and the final orders of each key range are the same, found by comparing the rows.
SELECT left(natural_key, -2) AS key_range, count(*) FILTER (rehearsed) AS rehearsal_rows,
       count(*) FILTER (survives) AS final_rows, count(outcome) = 0 AS identical
FROM record_fates LEFT JOIN recon_row_diff USING (entity, natural_key)
WHERE entity = 'orders' AND accepted
GROUP BY ALL
