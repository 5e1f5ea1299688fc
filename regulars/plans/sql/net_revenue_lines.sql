-- Revenue of every order line occurrence (reference SQL for tests).
SELECT orderkey, linenumber, customerkey, orderdate, quantity * netprice / exchangerate AS net_revenue
FROM order_lines
