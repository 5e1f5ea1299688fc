-- Value gap between retained and churned customers and the uplift of converting churners (reference SQL for tests).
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
seg AS (
    SELECT count(*) FILTER (WHERE n = 1) AS churned,
           sum(rev) FILTER (WHERE n = 1) / count(*) FILTER (WHERE n = 1) AS c_avg,
           sum(rev) FILTER (WHERE n >= 2) / count(*) FILTER (WHERE n >= 2) AS r_avg
    FROM per_customer
)
SELECT CAST(churned AS BIGINT) AS churned_customers, c_avg AS churned_avg_ltv, r_avg AS retained_avg_ltv,
       r_avg - c_avg AS ltv_gap,
       CAST(round(CAST(100.0 * (r_avg - c_avg) / c_avg AS DECIMAL(38, 10)), 1) AS DOUBLE) AS ltv_gap_pct,
       churned * 0.10 * (r_avg - c_avg) AS uplift_revenue
FROM seg
WHERE churned > 0 AND r_avg IS NOT NULL
