-- Returning cohort customers split into first-year returners and later win-backs (reference SQL for tests).
WITH known AS (
    SELECT *, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
cohort AS (
    SELECT customerkey, f FROM firsts, anchor
    WHERE f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE)
),
per_customer AS (
    SELECT c.customerkey, c.f, count(DISTINCT k.orderdate) AS n, coalesce(sum(k.rev), 0) AS rev
    FROM cohort c JOIN known k ON k.customerkey = c.customerkey AND k.orderdate <= c.f + 365
    GROUP BY c.customerkey, c.f
),
seconds AS (
    SELECT c.customerkey, min(k.orderdate) - c.f AS gap
    FROM cohort c JOIN known k ON k.customerkey = c.customerkey AND k.orderdate > c.f
    GROUP BY c.customerkey, c.f
),
groups AS (
    SELECT CASE WHEN gap <= 365 THEN 'Retained' ELSE 'Win_back' END AS g, count(*) AS c FROM seconds GROUP BY 1
),
tot AS (SELECT (SELECT count(*) FROM seconds) AS ret, (SELECT count(*) FROM cohort) AS coh)
SELECT g AS return_group, CAST(c AS BIGINT) AS customers,
       CAST((2 * c * 1000 + ret) // (2 * ret) AS DOUBLE) / 10 AS share_of_returners_pct,
       CAST((2 * c * 1000 + coh) // (2 * coh) AS DOUBLE) / 10 AS share_of_cohort_pct
FROM groups, tot
