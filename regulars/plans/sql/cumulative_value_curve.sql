-- Average cumulative revenue per acquired customer by months since first purchase (reference SQL for tests).
WITH known AS (
    SELECT customerkey, orderdate, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
lm AS (
    SELECT year(f.f) AS y, (year(k.orderdate) - year(f.f)) * 12 + month(k.orderdate) - month(f.f) AS m, k.rev
    FROM known k JOIN firsts f USING (customerkey)
),
cust AS (SELECT year(f) AS y, count(*) AS c FROM firsts GROUP BY 1),
grid AS (SELECT y, unnest(range(0, max(m) + 1)) AS m FROM lm GROUP BY y),
rev AS (SELECT y, m, sum(rev) AS r FROM lm GROUP BY y, m),
cum AS (
    SELECT g.y, g.m, coalesce(sum(r) OVER (PARTITION BY g.y ORDER BY g.m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cr
    FROM grid g LEFT JOIN rev USING (y, m)
)
SELECT CAST(cum.y AS INTEGER) AS cohort_year, CAST(m AS INTEGER) AS months_since, CAST(c AS BIGINT) AS customers,
       cr AS cumulative_revenue, cr / c AS value_per_customer
FROM cum JOIN cust USING (y)
