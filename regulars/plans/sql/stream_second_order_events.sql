-- Customers with two or more distinct order dates: their two earliest dates and the gap
-- between them (reference SQL for tests).
WITH dates AS (
    SELECT DISTINCT customerkey, orderdate FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customerkey ORDER BY orderdate) AS k FROM dates
),
pairs AS (
    SELECT customerkey,
           max(orderdate) FILTER (WHERE k = 1) AS first_purchase_date,
           max(orderdate) FILTER (WHERE k = 2) AS second_purchase_date
    FROM ranked WHERE k <= 2
    GROUP BY customerkey
)
SELECT customerkey, first_purchase_date, second_purchase_date,
       CAST(second_purchase_date - first_purchase_date AS INTEGER) AS days_between,
       second_purchase_date - first_purchase_date <= 365 AS within_365
FROM pairs
WHERE second_purchase_date IS NOT NULL
