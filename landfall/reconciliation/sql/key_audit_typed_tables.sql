WITH links(child_table, child_column, parent_table) AS (VALUES
    ('nation', 'n_regionkey', 'region'), ('customer', 'c_nationkey', 'nation'), ('supplier', 's_nationkey', 'nation'),
    ('orders', 'o_custkey', 'customer'), ('lineitem', 'l_orderkey', 'orders'), ('lineitem', 'l_partkey', 'part'),
    ('lineitem', 'l_suppkey', 'supplier')
), children(child_column, id) AS (
    SELECT 'n_regionkey', n_regionkey FROM nation UNION ALL SELECT 'c_nationkey', c_nationkey FROM customer
    UNION ALL SELECT 's_nationkey', s_nationkey FROM supplier UNION ALL SELECT 'o_custkey', o_custkey FROM orders
    UNION ALL SELECT unnest(['l_orderkey', 'l_partkey', 'l_suppkey']), unnest([l_orderkey, l_partkey, l_suppkey])
    FROM lineitem
), parents(parent_table, id) AS (
    SELECT 'region', r_regionkey FROM region UNION ALL SELECT 'nation', n_nationkey FROM nation
    UNION ALL SELECT 'customer', c_custkey FROM customer UNION ALL SELECT 'orders', o_orderkey FROM orders
    UNION ALL SELECT 'part', p_partkey FROM part UNION ALL SELECT 'supplier', s_suppkey FROM supplier
), orphaned AS (
    SELECT * FROM links JOIN children USING (child_column) ANTI JOIN parents USING (parent_table, id)
), unused AS (
    SELECT * FROM links JOIN parents USING (parent_table) ANTI JOIN children USING (child_column, id)
)
SELECT *,
       (SELECT count(*) FROM children WHERE child_column = links.child_column) AS child_rows,
       (SELECT count(*) - count(id) FROM children WHERE child_column = links.child_column) AS null_keys,
       (SELECT count(id) FROM orphaned WHERE child_column = links.child_column) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphaned WHERE child_column = links.child_column) AS orphan_keys,
       (SELECT count(*) FROM unused WHERE child_column = links.child_column) AS unused_parents
FROM links
