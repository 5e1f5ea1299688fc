-- Share of each acquisition month's customers buying in each later month (reference SQL for tests).
WITH known AS (
    SELECT customerkey, orderdate, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
lm AS (
    SELECT CAST(date_trunc('month', f.f) AS DATE) AS cm,
           (year(k.orderdate) - year(f.f)) * 12 + month(k.orderdate) - month(f.f) AS m, k.customerkey, k.rev
    FROM known k JOIN firsts f USING (customerkey)
),
sizes AS (SELECT CAST(date_trunc('month', f) AS DATE) AS cm, count(*) AS size FROM firsts GROUP BY 1),
cells AS (SELECT cm, m, count(DISTINCT customerkey) AS active, sum(rev) AS revenue FROM lm GROUP BY cm, m)
SELECT cells.cm AS cohort_month, CAST(m AS INTEGER) AS months_since, CAST(size AS BIGINT) AS cohort_size,
       CAST(active AS BIGINT) AS active_customers,
       CAST((2 * active * 10000 + size) // (2 * size) AS DOUBLE) / 100 AS active_pct, revenue
FROM cells JOIN sizes USING (cm)
