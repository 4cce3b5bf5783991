-- The entities in load order.
SELECT * FROM (VALUES ('customers', 1), ('products', 2), ('orders', 3)) AS listed(entity, entity_no)
