-- Retention and first/second order values per complete acquisition year (reference SQL for tests).
WITH lines AS (
    SELECT customerkey, orderdate, quantity * netprice / exchangerate AS rev
    FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM lines),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM lines GROUP BY customerkey),
eligible AS (
    SELECT firsts.customerkey, firsts.f, year(firsts.f) AS y, month(firsts.f) AS m
    FROM firsts, anchor
    WHERE firsts.f <= CAST(a - INTERVAL 12 MONTH AS DATE)
),
complete_years AS (SELECT y FROM eligible GROUP BY y HAVING count(DISTINCT m) = 12),
orders AS (
    SELECT e.customerkey, e.y, l.orderdate, sum(l.rev) AS rev,
           dense_rank() OVER (PARTITION BY e.customerkey ORDER BY l.orderdate) AS k
    FROM eligible e
    JOIN complete_years USING (y)
    JOIN lines l ON l.customerkey = e.customerkey AND l.orderdate <= CAST(e.f + INTERVAL 365 DAY AS DATE)
    GROUP BY e.customerkey, e.y, l.orderdate
),
per_customer AS (
    SELECT customerkey, y, max(k) AS n,
           sum(CASE WHEN k = 1 THEN rev END) AS o1, sum(CASE WHEN k = 2 THEN rev END) AS o2
    FROM orders GROUP BY customerkey, y
),
per_year AS (
    SELECT y, count(*) AS acquired,
           count(*) FILTER (WHERE n = 1) AS churned,
           count(*) FILTER (WHERE n >= 2) AS retained,
           coalesce(sum(o1) FILTER (WHERE n >= 2), 0) AS s1,
           coalesce(sum(o2) FILTER (WHERE n >= 2), 0) AS s2
    FROM per_customer GROUP BY y
)
SELECT CAST(y AS INTEGER) AS cohort_year,
       CAST(acquired AS BIGINT) AS total_acquired_customers,
       CAST(churned AS BIGINT) AS churned_customer_count,
       CAST(retained AS BIGINT) AS retained_customer_count,
       CAST((2 * retained * 10000 + acquired) // (2 * acquired) AS DOUBLE) / 100 AS retention_rate_pct,
       CAST(round(CAST(s1 / retained AS DECIMAL(38, 10)), 2) AS DOUBLE) AS retained_order_1_aov,
       CAST(round(CAST(s2 / retained AS DECIMAL(38, 10)), 2) AS DOUBLE) AS retained_order_2_aov
FROM per_year
WHERE retained > 0
ORDER BY y
