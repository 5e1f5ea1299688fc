-- Dashboard measures per gateway subcategory (reference SQL for tests).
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
per_customer AS (
    SELECT w.customerkey, max(w.k) AS n, coalesce(sum(w.rev), 0) AS rev,
           min(w.orderdate) AS f, min(w.orderdate) FILTER (WHERE w.k = 2) AS s
    FROM in_window w GROUP BY w.customerkey
),
seconds AS (
    SELECT c.customerkey, min(pl.orderdate) - c.f AS gap
    FROM cohort c JOIN pl ON pl.customerkey = c.customerkey AND pl.orderdate > c.f
    GROUP BY c.customerkey, c.f
),
gw AS (SELECT DISTINCT customerkey, subcategoryname AS g FROM in_window WHERE k = 1 AND subcategoryname IS NOT NULL),
per AS (
    SELECT g, count(*) AS acq, count(*) FILTER (WHERE p.n >= 2) AS ret,
           sum(p.rev) FILTER (WHERE p.n >= 2) AS ret_rev, sum(p.rev) FILTER (WHERE p.n = 1) AS churn_rev,
           count(*) FILTER (WHERE s.gap <= 90) AS back90
    FROM gw JOIN per_customer p USING (customerkey) LEFT JOIN seconds s USING (customerkey)
    GROUP BY g
)
SELECT g AS gateway, CAST(acq AS BIGINT) AS acquired,
       CAST((2 * ret * 10000 + acq) // (2 * acq) AS DOUBLE) / 100 AS retention_rate_pct,
       CASE WHEN ret > 0 AND acq > ret
            THEN CAST(round(CAST((ret_rev / ret) / (churn_rev / (acq - ret)) AS DECIMAL(38, 10)), 2) AS DOUBLE) END
           AS ltv_multiplier,
       CAST((2 * back90 * 10000 + acq) // (2 * acq) AS DOUBLE) / 100 AS back_within_90_pct
FROM per
