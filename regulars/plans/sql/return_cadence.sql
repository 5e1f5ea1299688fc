-- Days from first to second purchase of mature-cohort returners, bucketed (reference SQL for tests).
WITH lines AS (
    SELECT DISTINCT customerkey, orderdate
    FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM lines),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM lines GROUP BY customerkey),
cohort AS (
    SELECT firsts.customerkey, firsts.f
    FROM firsts, anchor
    WHERE firsts.f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE)
),
seconds AS (
    SELECT c.customerkey, min(l.orderdate) - c.f AS gap
    FROM cohort c JOIN lines l ON l.customerkey = c.customerkey AND l.orderdate > c.f
    GROUP BY c.customerkey, c.f
),
buckets AS (
    SELECT CASE WHEN gap <= 90 THEN '01. 0-90 Days'
                WHEN gap <= 180 THEN '02. 91-180 Days'
                WHEN gap <= 270 THEN '03. 181-270 Days'
                WHEN gap <= 365 THEN '04. 271-365 Days'
                ELSE '05. 365+ Days' END AS b,
           count(*) AS c
    FROM seconds GROUP BY 1
),
tot AS (SELECT (SELECT count(*) FROM seconds) AS ret, (SELECT count(*) FROM cohort) AS coh)
SELECT b AS return_window_bucket,
       CAST(c AS BIGINT) AS repeat_customer_count,
       CAST((2 * c * 1000 + ret) // (2 * ret) AS DOUBLE) / 10 AS repeat_buyer_share_pct,
       CAST((2 * c * 1000 + coh) // (2 * coh) AS DOUBLE) / 10 AS cohort_conversion_pct
FROM buckets, tot
ORDER BY b
