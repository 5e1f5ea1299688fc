-- Mature-cohort customers and first-year revenue by first-year order count (reference SQL for tests).
WITH lines AS (
    SELECT customerkey, orderdate, quantity * netprice / exchangerate AS rev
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
per_customer AS (
    SELECT c.customerkey, count(DISTINCT l.orderdate) AS n, coalesce(sum(l.rev), 0) AS rev
    FROM cohort c JOIN lines l
      ON l.customerkey = c.customerkey AND l.orderdate <= CAST(c.f + INTERVAL 365 DAY AS DATE)
    GROUP BY c.customerkey
),
seg AS (
    SELECT CASE WHEN n = 1 THEN '1_Order' WHEN n = 2 THEN '2_Orders' ELSE '3+_Orders' END AS s,
           count(*) AS c, sum(rev) AS r
    FROM per_customer GROUP BY 1
),
tot AS (SELECT sum(c) AS tc, sum(r) AS tr FROM seg)
SELECT s AS order_frequency_bucket,
       CAST(c AS BIGINT) AS total_customer_count,
       CAST((2 * c * 1000 + tc) // (2 * tc) AS DOUBLE) / 10 AS customer_share_pct,
       r AS total_segment_revenue,
       CAST(round(CAST(100.0 * r / tr AS DECIMAL(38, 10)), 1) AS DOUBLE) AS revenue_share_pct
FROM seg, tot
ORDER BY s
