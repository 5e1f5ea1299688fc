-- One row per customer and purchase date (reference SQL for tests).
SELECT customerkey, orderdate,
       sum(quantity * netprice / exchangerate) AS revenue,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT orderkey) AS BIGINT) AS order_count,
       list_sort(list(DISTINCT productkey)) AS products
FROM order_lines
WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
GROUP BY customerkey, orderdate
