-- Segment and frequency labels of mature-cohort customers (reference SQL for tests).
WITH known AS (SELECT * FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
cohort AS (
    SELECT customerkey, f FROM firsts, anchor
    WHERE f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE)
),
n AS (
    SELECT c.customerkey, count(DISTINCT k.orderdate) AS n
    FROM cohort c JOIN known k ON k.customerkey = c.customerkey AND k.orderdate <= c.f + 365
    GROUP BY c.customerkey
)
SELECT customerkey, CAST(n AS BIGINT) AS orders_in_window,
       CASE WHEN n = 1 THEN 'Churned_Cust' ELSE 'Retained_Cust' END AS customer_segment,
       CASE WHEN n = 1 THEN '1_Order' WHEN n = 2 THEN '2_Orders' ELSE '3+_Orders' END AS order_frequency_bucket
FROM n
