-- Revenue per customer and purchase date with demographics and cohort (reference SQL for tests).
WITH lines AS (
    SELECT customerkey, orderdate, quantity * netprice / exchangerate AS rev
    FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
days AS (
    SELECT customerkey, orderdate, sum(rev) AS rev, count(*) AS n
    FROM lines GROUP BY customerkey, orderdate
),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM lines GROUP BY customerkey),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customerkey
            ORDER BY updated_at DESC, givenname ASC NULLS LAST, surname ASC NULLS LAST) AS r
        FROM shoppers) WHERE r = 1
)
SELECT d.customerkey,
       d.orderdate,
       d.rev AS total_net_revenue,
       CAST(d.n AS BIGINT) AS num_orders,
       coalesce(trim(s.givenname, ' '), '') || ' ' || coalesce(trim(s.surname, ' '), '') AS full_name,
       s.age,
       s.countryfull,
       f.f AS first_purchase_date,
       CAST(year(f.f) AS INTEGER) AS cohort_year
FROM days d
JOIN firsts f ON f.customerkey = d.customerkey
LEFT JOIN latest s ON s.customerkey = d.customerkey
