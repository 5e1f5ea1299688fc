-- Mean first and second order value of retained customers per acquisition year (reference SQL for tests).
WITH known AS (
    SELECT customerkey, orderdate, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
eligible AS (SELECT customerkey, f FROM firsts, anchor WHERE f <= CAST(a - INTERVAL 12 MONTH AS DATE)),
orders AS (
    SELECT e.customerkey, year(e.f) AS y, k.orderdate, sum(k.rev) AS rev,
           dense_rank() OVER (PARTITION BY e.customerkey ORDER BY k.orderdate) AS r
    FROM eligible e JOIN known k ON k.customerkey = e.customerkey AND k.orderdate <= e.f + 365
    GROUP BY e.customerkey, e.f, k.orderdate
),
retained AS (SELECT customerkey FROM orders GROUP BY customerkey HAVING max(r) >= 2),
per_rank AS (
    SELECT o.y, o.r, coalesce(sum(o.rev), 0) AS total
    FROM orders o JOIN retained USING (customerkey)
    WHERE o.r <= 2 GROUP BY o.y, o.r
),
counts AS (
    SELECT o.y, count(DISTINCT o.customerkey) AS c
    FROM orders o JOIN retained USING (customerkey) GROUP BY o.y
)
SELECT CAST(p.y AS INTEGER) AS cohort_year, CAST(p.r AS INTEGER) AS order_rank,
       CAST(c AS BIGINT) AS retained_customers,
       CAST(round(CAST(total / c AS DECIMAL(38, 10)), 2) AS DOUBLE) AS aov
FROM per_rank p JOIN counts USING (y)
ORDER BY 1, 2
