-- Retention per first-order subcategory against the cohort baseline (reference SQL for tests).
WITH known AS (
    SELECT * FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM known),
pl AS (
    SELECT k.customerkey, k.orderdate, p.subcategoryname
    FROM known k JOIN products p ON p.productkey = k.productkey
),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM pl GROUP BY customerkey),
cohort AS (
    SELECT firsts.customerkey, firsts.f
    FROM firsts, anchor
    WHERE firsts.f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE)
),
n AS (
    SELECT c.customerkey, count(DISTINCT pl.orderdate) AS n
    FROM cohort c JOIN pl ON pl.customerkey = c.customerkey AND pl.orderdate <= CAST(c.f + INTERVAL 365 DAY AS DATE)
    GROUP BY c.customerkey
),
gw AS (
    SELECT DISTINCT c.customerkey, pl.subcategoryname AS g
    FROM cohort c JOIN pl ON pl.customerkey = c.customerkey AND pl.orderdate = c.f
    WHERE pl.subcategoryname IS NOT NULL
),
base AS (SELECT count(*) AS coh, count(*) FILTER (WHERE n >= 2) AS bret FROM n),
per AS (
    SELECT g, count(DISTINCT gw.customerkey) AS acq,
           count(DISTINCT CASE WHEN n.n >= 2 THEN gw.customerkey END) AS ret
    FROM gw JOIN n ON n.customerkey = gw.customerkey
    GROUP BY g
),
units AS (
    SELECT g, ret, acq,
           (2 * ret * 10000 + acq) // (2 * acq) AS rate_u,
           (2 * bret * 10000 + coh) // (2 * coh) AS base_u
    FROM per, base
    WHERE ret > 0
)
SELECT g AS subcategoryname,
       CAST(ret AS BIGINT) AS retained_customer_count,
       CAST(acq AS BIGINT) AS total_acquired_customer_count,
       CAST(rate_u AS DOUBLE) / 100 AS subcategory_retention_rate_pct,
       CAST(base_u AS DOUBLE) / 100 AS company_baseline_rate_pct,
       CAST(rate_u - base_u AS DOUBLE) / 100 AS vs_baseline_pct_points
FROM units
ORDER BY ret DESC, g
