-- Per-customer first-year profile over one copy of each dated line with a customer
-- (reference SQL for tests).
WITH lines AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY orderkey, linenumber
            ORDER BY loaded_at, orderdate NULLS LAST, deliverydate NULLS LAST, customerkey NULLS LAST,
                     storekey NULLS LAST, productkey NULLS LAST, quantity NULLS LAST, unitprice NULLS LAST,
                     netprice NULLS LAST, unitcost NULLS LAST, currencycode NULLS LAST, exchangerate NULLS LAST) AS r
        FROM order_lines
        WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL)
    WHERE r = 1
),
firsts AS (
    SELECT customerkey, min(orderdate) AS f FROM lines GROUP BY customerkey
),
seconds AS (
    SELECT l.customerkey, min(l.orderdate) AS s
    FROM lines l JOIN firsts USING (customerkey)
    WHERE l.orderdate > f
    GROUP BY l.customerkey
)
SELECT l.customerkey,
       f AS first_purchase_date,
       CAST(count(DISTINCT l.orderdate) FILTER (WHERE l.orderdate <= f + 365) AS BIGINT) AS orders_in_window,
       coalesce(sum(quantity * netprice / exchangerate) FILTER (WHERE l.orderdate <= f + 365), 0) AS revenue_in_window,
       max(s) AS second_purchase_date,
       max(l.orderdate) AS last_purchase_date
FROM lines l JOIN firsts USING (customerkey) LEFT JOIN seconds USING (customerkey)
GROUP BY l.customerkey, f
