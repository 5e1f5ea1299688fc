-- First-year profile of every customer (reference SQL for tests).
WITH days AS (
    SELECT customerkey, orderdate, sum(quantity * netprice / exchangerate) AS rev
    FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
    GROUP BY customerkey, orderdate
),
numbered AS (
    SELECT *, min(orderdate) OVER (PARTITION BY customerkey) AS f,
           row_number() OVER (PARTITION BY customerkey ORDER BY orderdate) AS k
    FROM days
)
SELECT customerkey,
       f AS first_purchase_date,
       CAST(year(f) AS INTEGER) AS cohort_year,
       CAST(count(*) FILTER (WHERE orderdate <= f + 365) AS BIGINT) AS orders_in_window,
       coalesce(sum(rev) FILTER (WHERE orderdate <= f + 365), 0) AS revenue_in_window,
       max(rev) FILTER (WHERE k = 1) AS order_1_revenue,
       max(rev) FILTER (WHERE k = 2 AND orderdate <= f + 365) AS order_2_revenue,
       CAST(max(orderdate) FILTER (WHERE k = 2) - f AS INTEGER) AS days_to_second_order
FROM numbered
GROUP BY customerkey, f
