-- Single-purchase customers at most 90 days after that purchase (reference SQL for tests).
WITH known AS (
    SELECT *, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM known),
per_customer AS (
    SELECT customerkey, min(orderdate) AS f, count(DISTINCT orderdate) AS days FROM known GROUP BY customerkey
),
first_day AS (
    SELECT p.customerkey, sum(k.rev) AS first_rev
    FROM per_customer p JOIN known k ON k.customerkey = p.customerkey AND k.orderdate = p.f
    GROUP BY p.customerkey
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customerkey ORDER BY updated_at DESC, givenname ASC NULLS LAST, surname ASC NULLS LAST) AS r
        FROM shoppers) WHERE r = 1
)
SELECT p.customerkey, p.f AS first_purchase_date, CAST(a - p.f AS INTEGER) AS days_since_first,
       d.first_rev AS first_order_revenue,
       coalesce(trim(s.givenname, ' '), '') || ' ' || coalesce(trim(s.surname, ' '), '') AS full_name,
       s.countryfull
FROM per_customer p JOIN first_day d USING (customerkey) CROSS JOIN anchor
LEFT JOIN latest s ON s.customerkey = p.customerkey
WHERE p.days = 1 AND a - p.f <= 90
