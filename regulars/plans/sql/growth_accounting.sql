-- Monthly growth accounting of active customers (reference SQL for tests).
WITH known AS (
    SELECT customerkey, CAST(date_trunc('month', orderdate) AS DATE) AS m, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
cm AS (SELECT customerkey, m, sum(rev) AS rev FROM known GROUP BY 1, 2),
firsts AS (SELECT customerkey, min(m) AS f FROM cm GROUP BY 1),
last_month AS (SELECT max(m) AS lm FROM cm),
active AS (
    SELECT c.m, c.customerkey, c.rev,
           CASE WHEN c.m = f.f THEN 'new'
                WHEN EXISTS (SELECT 1 FROM cm p WHERE p.customerkey = c.customerkey
                             AND p.m = CAST(c.m - INTERVAL 1 MONTH AS DATE)) THEN 'retained'
                ELSE 'resurrected' END AS status
    FROM cm c JOIN firsts f USING (customerkey)
),
churned AS (
    SELECT CAST(c.m + INTERVAL 1 MONTH AS DATE) AS m, count(*) AS n
    FROM cm c, last_month
    WHERE CAST(c.m + INTERVAL 1 MONTH AS DATE) <= lm
      AND NOT EXISTS (SELECT 1 FROM cm x WHERE x.customerkey = c.customerkey
                      AND x.m = CAST(c.m + INTERVAL 1 MONTH AS DATE))
    GROUP BY 1
),
months AS (SELECT m FROM active UNION SELECT m FROM churned),
per_month AS (
    SELECT months.m,
           count(a.customerkey) AS active_customers,
           count(*) FILTER (WHERE a.status = 'new') AS new_customers,
           count(*) FILTER (WHERE a.status = 'retained') AS retained_customers,
           count(*) FILTER (WHERE a.status = 'resurrected') AS resurrected_customers,
           coalesce(sum(a.rev) FILTER (WHERE a.status = 'new'), 0) AS new_revenue,
           coalesce(sum(a.rev) FILTER (WHERE a.status = 'retained'), 0) AS retained_revenue,
           coalesce(sum(a.rev) FILTER (WHERE a.status = 'resurrected'), 0) AS resurrected_revenue
    FROM months LEFT JOIN active a ON a.m = months.m
    GROUP BY months.m
)
SELECT p.m AS month, CAST(active_customers AS BIGINT) AS active_customers,
       CAST(new_customers AS BIGINT) AS new_customers, CAST(retained_customers AS BIGINT) AS retained_customers,
       CAST(resurrected_customers AS BIGINT) AS resurrected_customers,
       CAST(coalesce(c.n, 0) AS BIGINT) AS churned_customers,
       new_revenue, retained_revenue, resurrected_revenue,
       CASE WHEN coalesce(c.n, 0) > 0 THEN (new_customers + resurrected_customers) / c.n END AS quick_ratio
FROM per_month p LEFT JOIN churned c ON c.m = p.m
