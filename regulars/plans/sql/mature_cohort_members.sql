-- Customers of the mature cohort (reference SQL for tests).
WITH known AS (SELECT * FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey)
SELECT customerkey, f AS first_purchase_date, CAST(a - f AS INTEGER) AS days_before_anchor
FROM firsts, anchor
WHERE f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE)
