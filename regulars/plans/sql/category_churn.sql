-- Per category, first-year repeat buyers of it (reference SQL for tests).
WITH lines AS (
    SELECT DISTINCT k.customerkey, p.categoryname, k.orderdate
    FROM order_lines k JOIN products p ON p.productkey = k.productkey
    WHERE k.customerkey IS NOT NULL AND k.orderdate IS NOT NULL
),
firsts AS (SELECT customerkey, categoryname, min(orderdate) AS f FROM lines GROUP BY 1, 2),
per_buyer AS (
    SELECT f.customerkey, f.categoryname,
           count(l.orderdate) FILTER (WHERE l.orderdate > f.f AND l.orderdate <= f.f + 365) > 0 AS again
    FROM firsts f JOIN lines l ON l.customerkey = f.customerkey AND l.categoryname = f.categoryname
    GROUP BY 1, 2
)
SELECT categoryname, CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE again) AS BIGINT) AS repeat_buyers,
       CAST((2 * count(*) FILTER (WHERE again) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS repeat_rate_pct
FROM per_buyer
GROUP BY categoryname
