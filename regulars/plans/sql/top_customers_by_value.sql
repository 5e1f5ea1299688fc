-- The 100 customers with the highest lifetime revenue (reference SQL for tests).
WITH per_customer AS (
    SELECT customerkey,
           coalesce(sum(quantity * netprice / exchangerate), 0) AS lifetime_revenue,
           count(DISTINCT orderdate) AS orders,
           min(orderdate) AS first_purchase_date,
           max(orderdate) AS last_purchase_date
    FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
    GROUP BY customerkey
)
SELECT CAST(row_number() OVER (ORDER BY lifetime_revenue DESC, customerkey) AS INTEGER) AS value_rank,
       customerkey, lifetime_revenue, CAST(orders AS BIGINT) AS orders, first_purchase_date, last_purchase_date
FROM per_customer
ORDER BY lifetime_revenue DESC, customerkey
LIMIT 100
