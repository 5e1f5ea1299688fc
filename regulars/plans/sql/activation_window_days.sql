-- Purchase dates within each customer's first 365 days (reference SQL for tests).
WITH days AS (
    SELECT customerkey, orderdate, sum(quantity * netprice / exchangerate) AS revenue
    FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
    GROUP BY customerkey, orderdate
),
numbered AS (
    SELECT *, min(orderdate) OVER (PARTITION BY customerkey) AS f,
           row_number() OVER (PARTITION BY customerkey ORDER BY orderdate) AS k
    FROM days
)
SELECT customerkey, orderdate, CAST(orderdate - f AS INTEGER) AS day_offset,
       CAST(k AS INTEGER) AS order_number, revenue
FROM numbered
WHERE orderdate - f <= 365
