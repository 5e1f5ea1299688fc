-- Rows read, loaded and quarantined per star table (reference SQL for tests).
SELECT 'order_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL AND exchangerate IS NOT NULL
                                AND exchangerate <> 0) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE customerkey IS NULL OR orderdate IS NULL OR exchangerate IS NULL
                                OR exchangerate = 0) AS BIGINT) AS rows_quarantined
FROM order_lines
UNION ALL SELECT 'shoppers', count(*), count(*), 0 FROM shoppers
UNION ALL SELECT 'products', count(*), count(*), 0 FROM products
UNION ALL SELECT 'stores', count(*), count(*), 0 FROM stores
UNION ALL SELECT 'currency_rates', count(*), count(*), 0 FROM currency_rates
