-- Single-purchase customers between day 270 and 365 of their first year (reference SQL for tests).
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
done AS (SELECT 1)
SELECT p.customerkey, p.f AS first_purchase_date, CAST(a - p.f AS INTEGER) AS days_since_first,
       CAST(365 - (a - p.f) AS INTEGER) AS days_left, d.first_rev AS first_order_revenue
FROM per_customer p JOIN first_day d USING (customerkey) CROSS JOIN anchor
WHERE p.days = 1 AND a - p.f BETWEEN 270 AND 365
