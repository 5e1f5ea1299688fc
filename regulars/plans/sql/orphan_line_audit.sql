-- Order lines whose customer or product has no dimension row (reference SQL for tests).
WITH orphans AS (
    SELECT 'missing_customer' AS kind, l.customerkey AS k, l.orderdate, l.quantity * l.netprice / l.exchangerate AS rev
    FROM order_lines l
    WHERE l.customerkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customerkey = l.customerkey)
    UNION ALL
    SELECT 'missing_product', l.productkey, l.orderdate, l.quantity * l.netprice / l.exchangerate
    FROM order_lines l
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.productkey = l.productkey)
)
SELECT kind, CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT k) AS BIGINT) AS distinct_keys,
       sum(rev) AS revenue, min(orderdate) AS first_orderdate, max(orderdate) AS last_orderdate
FROM orphans GROUP BY kind
