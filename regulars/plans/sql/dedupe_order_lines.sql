-- One copy of each order line (reference SQL for tests).
SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY orderkey, linenumber
        ORDER BY loaded_at, orderdate NULLS LAST, deliverydate NULLS LAST, customerkey NULLS LAST,
                 storekey NULLS LAST, productkey NULLS LAST, quantity NULLS LAST, unitprice NULLS LAST,
                 netprice NULLS LAST, unitcost NULLS LAST, currencycode NULLS LAST, exchangerate NULLS LAST) AS r
    FROM order_lines)
WHERE r = 1
