-- Cohort-wide retention counting each customer once (reference SQL for tests).
WITH known AS (
    SELECT * FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM known),
pl AS (
    SELECT k.customerkey, k.orderdate, k.productkey, p.subcategoryname,
           k.quantity * k.netprice / k.exchangerate AS rev
    FROM known k JOIN products p ON p.productkey = k.productkey
),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM pl GROUP BY customerkey),
cohort AS (
    SELECT firsts.customerkey, firsts.f
    FROM firsts, anchor
    WHERE firsts.f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE)
),
in_window AS (
    SELECT pl.*, dense_rank() OVER (PARTITION BY pl.customerkey ORDER BY pl.orderdate) AS k
    FROM cohort c JOIN pl ON pl.customerkey = c.customerkey AND pl.orderdate <= c.f + 365
),
n AS (SELECT customerkey, max(k) AS n FROM in_window GROUP BY customerkey),
totals AS (SELECT count(*) AS coh, count(*) FILTER (WHERE n >= 2) AS ret FROM n)
SELECT CAST(coh AS BIGINT) AS cohort_customers, CAST(ret AS BIGINT) AS retained_customers,
       CASE WHEN coh > 0 THEN CAST((2 * ret * 10000 + coh) // (2 * coh) AS DOUBLE) / 100 END AS baseline_rate_pct
FROM totals
