-- Acquisition years of eligible customers and their month coverage (reference SQL for tests).
WITH known AS (SELECT * FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
eligible AS (SELECT f FROM firsts, anchor WHERE f <= CAST(a - INTERVAL 12 MONTH AS DATE))
SELECT CAST(year(f) AS INTEGER) AS cohort_year,
       CAST(count(DISTINCT month(f)) AS INTEGER) AS months_covered,
       CAST(count(*) AS BIGINT) AS eligible_customers,
       count(DISTINCT month(f)) = 12 AS is_complete
FROM eligible
GROUP BY year(f)
ORDER BY 1
