-- Dimension keys occurring more than once (reference SQL for tests).
SELECT 'shoppers' AS table_name, customerkey AS key_value, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT shoppers) AS BIGINT) AS distinct_rows
FROM shoppers GROUP BY customerkey HAVING count(*) >= 2
UNION ALL
SELECT 'products', productkey, count(*), count(DISTINCT products) FROM products GROUP BY productkey HAVING count(*) >= 2
UNION ALL
SELECT 'stores', storekey, count(*), count(DISTINCT stores) FROM stores GROUP BY storekey HAVING count(*) >= 2
