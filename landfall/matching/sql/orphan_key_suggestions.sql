-- Two keys are within one edit if they have the same text before and after one gap of at most one character.
WITH ids AS (
    SELECT entity, natural_key AS id, count(*) AS order_count FROM order_parents WHERE problem = 'missing' GROUP BY ALL
    UNION ALL
    SELECT entity, natural_key, NULL FROM dedupe_keep_last WHERE entity <> 'orders'
), gaps AS (
    SELECT *, left(upper(id), place) AS head, unnest([upper(id)[place + 1:], upper(id)[place + 2:]]) AS tail
    FROM (SELECT *, unnest(range(length(id) + 1)) AS place FROM ids)
), pairs AS (
    SELECT DISTINCT entity, orphan.id AS orphan_key, known.id AS candidate_key,
           (upper(orphan.id) <> upper(known.id))::INTEGER AS distance, orphan.order_count
    FROM gaps AS orphan JOIN gaps AS known USING (entity, head, tail)
    WHERE orphan.order_count IS NOT NULL AND known.order_count IS NULL
)
SELECT *,
       distance = min(distance) OVER (PARTITION BY entity, orphan_key)
           AND count(*) OVER (PARTITION BY entity, orphan_key, distance) = 1 AS unambiguous
FROM pairs
