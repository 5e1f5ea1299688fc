-- Days to the second purchase of returning mature-cohort customers (reference SQL for tests).
WITH known AS (SELECT * FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
cohort AS (
    SELECT customerkey, f FROM firsts, anchor
    WHERE f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE)
),
seconds AS (
    SELECT c.customerkey, c.f, min(k.orderdate) AS s
    FROM cohort c JOIN known k ON k.customerkey = c.customerkey AND k.orderdate > c.f
    GROUP BY c.customerkey, c.f
)
SELECT customerkey, s AS second_purchase_date, CAST(s - f AS INTEGER) AS days_to_second,
       CASE WHEN s - f <= 90 THEN '01. 0-90 Days' WHEN s - f <= 180 THEN '02. 91-180 Days'
            WHEN s - f <= 270 THEN '03. 181-270 Days' WHEN s - f <= 365 THEN '04. 271-365 Days'
            ELSE '05. 365+ Days' END AS return_window_bucket
FROM seconds
