-- Order lines with a catalogue row and the customer's first purchase among them (reference SQL for tests).
WITH pl AS (
    SELECT k.orderkey, k.linenumber, k.customerkey, k.orderdate, k.productkey, p.subcategorykey, p.subcategoryname,
           k.quantity * k.netprice / k.exchangerate AS net_revenue
    FROM order_lines k JOIN products p ON p.productkey = k.productkey
    WHERE k.customerkey IS NOT NULL AND k.orderdate IS NOT NULL
)
SELECT *, min(orderdate) OVER (PARTITION BY customerkey) AS first_purchase_date FROM pl
