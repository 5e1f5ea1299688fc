-- Mature-cohort retention and value multiplier as of every month end (reference SQL for tests).
WITH known AS (
    SELECT customerkey, orderdate, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
span AS (SELECT min(orderdate) AS lo, max(orderdate) AS hi FROM known),
month_ends AS (
    SELECT CAST(last_day(m) AS DATE) AS as_of
    FROM span, generate_series(CAST(date_trunc('month', lo + INTERVAL 24 MONTH) AS DATE),
                               CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH) AS t(m)
),
anchors AS (
    SELECT as_of, (SELECT max(orderdate) FROM known WHERE orderdate <= as_of) AS a FROM month_ends
),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
per_customer AS (
    SELECT f.customerkey, f.f, count(DISTINCT k.orderdate) AS n, coalesce(sum(k.rev), 0) AS rev
    FROM firsts f JOIN known k ON k.customerkey = f.customerkey AND k.orderdate <= f.f + 365
    GROUP BY f.customerkey, f.f
),
members AS (
    SELECT a.as_of, a.a, p.* FROM anchors a JOIN per_customer p
      ON p.f BETWEEN CAST(a.a - INTERVAL 24 MONTH AS DATE) AND CAST(a.a - INTERVAL 12 MONTH AS DATE)
),
agg AS (
    SELECT as_of, a, count(*) AS c, count(*) FILTER (WHERE n >= 2) AS r,
           sum(rev) FILTER (WHERE n >= 2) / count(*) FILTER (WHERE n >= 2) AS ravg,
           sum(rev) FILTER (WHERE n = 1) / count(*) FILTER (WHERE n = 1) AS cavg
    FROM members GROUP BY as_of, a
)
SELECT as_of, a AS anchor_date, CAST(c AS BIGINT) AS cohort_customers, CAST(r AS BIGINT) AS retained_customers,
       CAST((2 * r * 10000 + c) // (2 * c) AS DOUBLE) / 100 AS retention_rate_pct,
       CASE WHEN r > 0 AND c > r THEN CAST(round(CAST(ravg / cavg AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS ltv_multiplier
FROM agg
