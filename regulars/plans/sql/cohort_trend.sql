-- Year-over-year trend of complete-cohort retention (reference SQL for tests).
WITH known AS (
    SELECT customerkey, orderdate, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
eligible AS (SELECT customerkey, f, year(f) AS y FROM firsts, anchor WHERE f <= CAST(a - INTERVAL 12 MONTH AS DATE)),
complete_years AS (SELECT y FROM eligible GROUP BY y HAVING count(DISTINCT month(f)) = 12),
orders AS (
    SELECT e.customerkey, e.y, k.orderdate, sum(k.rev) AS rev,
           dense_rank() OVER (PARTITION BY e.customerkey ORDER BY k.orderdate) AS r
    FROM eligible e JOIN complete_years USING (y)
    JOIN known k ON k.customerkey = e.customerkey AND k.orderdate <= e.f + 365
    GROUP BY e.customerkey, e.y, k.orderdate
),
per_customer AS (
    SELECT customerkey, y, max(r) AS n, sum(rev) FILTER (WHERE r = 1) AS o1, sum(rev) FILTER (WHERE r = 2) AS o2
    FROM orders GROUP BY customerkey, y
),
yearly AS (
    SELECT y, (2 * count(*) FILTER (WHERE n >= 2) * 10000 + count(*)) // (2 * count(*)) / 100.0 AS rate,
           round(CAST(coalesce(sum(o1) FILTER (WHERE n >= 2), 0) / count(*) FILTER (WHERE n >= 2) AS DECIMAL(38, 10)), 2) AS a1,
           round(CAST(coalesce(sum(o2) FILTER (WHERE n >= 2), 0) / count(*) FILTER (WHERE n >= 2) AS DECIMAL(38, 10)), 2) AS a2
    FROM per_customer GROUP BY y HAVING count(*) FILTER (WHERE n >= 2) > 0
)
SELECT CAST(y AS INTEGER) AS cohort_year, CAST(rate AS DOUBLE) AS retention_rate_pct,
       CAST(rate - lag(rate) OVER (ORDER BY y) AS DOUBLE) AS change_pts,
       CAST(round(CAST(rate / first_value(rate) OVER (ORDER BY y) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS growth_vs_first,
       rate = max(rate) OVER () AS is_peak,
       rate = min(rate) OVER () AS is_low,
       CAST(round(CAST(100 * (a2 - a1) / a1 AS DECIMAL(38, 10)), 1) AS DOUBLE) AS aov_2_vs_1_pct
FROM yearly
ORDER BY y
