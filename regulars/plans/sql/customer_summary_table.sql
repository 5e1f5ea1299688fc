-- One row per customer with profile, labels, cohort membership and display details (reference SQL for tests).
WITH days AS (
    SELECT customerkey, orderdate, sum(quantity * netprice / exchangerate) AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
    GROUP BY customerkey, orderdate
),
anchor AS (SELECT max(orderdate) AS a FROM days),
numbered AS (
    SELECT *, min(orderdate) OVER (PARTITION BY customerkey) AS f,
           row_number() OVER (PARTITION BY customerkey ORDER BY orderdate) AS k
    FROM days
),
profile AS (
    SELECT customerkey, f, count(*) FILTER (WHERE orderdate <= f + 365) AS n,
           coalesce(sum(rev) FILTER (WHERE orderdate <= f + 365), 0) AS rev,
           max(orderdate) FILTER (WHERE k = 2) - f AS gap
    FROM numbered GROUP BY customerkey, f
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customerkey ORDER BY updated_at DESC, givenname ASC NULLS LAST, surname ASC NULLS LAST) AS r
        FROM shoppers) WHERE r = 1
)
SELECT p.customerkey, p.f AS first_purchase_date, CAST(year(p.f) AS INTEGER) AS cohort_year,
       CAST(p.n AS BIGINT) AS orders_in_window, p.rev AS revenue_in_window,
       CAST(p.gap AS INTEGER) AS days_to_second_order,
       coalesce(trim(s.givenname, ' '), '') || ' ' || coalesce(trim(s.surname, ' '), '') AS full_name,
       s.age, s.countryfull,
       p.f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE) AS in_mature_cohort,
       CASE WHEN p.n = 1 THEN 'Churned_Cust' ELSE 'Retained_Cust' END AS customer_segment,
       CASE WHEN p.n = 1 THEN '1_Order' WHEN p.n = 2 THEN '2_Orders' ELSE '3+_Orders' END AS order_frequency_bucket
FROM profile p CROSS JOIN anchor LEFT JOIN latest s ON s.customerkey = p.customerkey
