-- Retention per product bought on the first purchase date (reference SQL for tests).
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
gp AS (SELECT DISTINCT customerkey, productkey FROM in_window WHERE k = 1),
base AS (SELECT count(*) AS coh, count(*) FILTER (WHERE n >= 2) AS bret FROM n),
per AS (
    SELECT productkey, count(*) AS acq, count(*) FILTER (WHERE n.n >= 2) AS ret
    FROM gp JOIN n USING (customerkey) GROUP BY productkey
),
units AS (
    SELECT per.*, (2 * ret * 10000 + acq) // (2 * acq) AS rate_u, (2 * bret * 10000 + coh) // (2 * coh) AS base_u
    FROM per, base
)
SELECT u.productkey, p.productname, p.subcategoryname, CAST(acq AS BIGINT) AS acquired, CAST(ret AS BIGINT) AS retained,
       CAST(rate_u AS DOUBLE) / 100 AS retention_rate_pct,
       CAST(base_u AS DOUBLE) / 100 AS baseline_rate_pct,
       CAST(rate_u - base_u AS DOUBLE) / 100 AS vs_baseline_pct_points
FROM units u LEFT JOIN products p ON p.productkey = u.productkey
