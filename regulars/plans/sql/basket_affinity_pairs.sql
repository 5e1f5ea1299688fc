-- Subcategories bought together on one purchase day: support, confidence and lift (reference SQL for tests).
WITH items AS (
    SELECT DISTINCT k.customerkey, k.orderdate, p.subcategoryname AS s
    FROM order_lines k JOIN products p ON p.productkey = k.productkey
    WHERE k.customerkey IS NOT NULL AND k.orderdate IS NOT NULL AND p.subcategoryname IS NOT NULL
),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customerkey, orderdate FROM items)),
singles AS (SELECT s, count(*) AS c FROM items GROUP BY s),
pairs AS (
    SELECT a.s AS sa, b.s AS sb, count(*) AS together
    FROM items a JOIN items b ON a.customerkey = b.customerkey AND a.orderdate = b.orderdate AND a.s < b.s
    GROUP BY a.s, b.s
)
SELECT sa AS subcategory_a, sb AS subcategory_b, CAST(together AS BIGINT) AS together,
       together / n AS support, together / ca.c AS confidence_a_b, together / cb.c AS confidence_b_a,
       together * n / (ca.c * cb.c) AS lift
FROM pairs JOIN singles ca ON ca.s = sa JOIN singles cb ON cb.s = sb, total
