-- First and last purchase, acquisition year and month, and purchase days per customer (reference SQL for tests).
SELECT customerkey,
       min(orderdate) AS first_purchase_date,
       CAST(year(min(orderdate)) AS INTEGER) AS cohort_year,
       CAST(month(min(orderdate)) AS INTEGER) AS cohort_month,
       max(orderdate) AS last_purchase_date,
       CAST(count(DISTINCT orderdate) AS BIGINT) AS purchase_days
FROM order_lines
WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
GROUP BY customerkey
