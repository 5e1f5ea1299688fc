-- Every order line occurrence with each rule it breaks (reference SQL for tests).
WITH flagged AS (
    SELECT l.*,
           EXISTS (SELECT 1 FROM products p WHERE p.productkey = l.productkey) AS known_product,
           EXISTS (SELECT 1 FROM shoppers s WHERE s.customerkey = l.customerkey) AS known_customer
    FROM order_lines l
)
SELECT orderkey, linenumber, 'null_customer' AS rule, loaded_at FROM flagged WHERE customerkey IS NULL
UNION ALL SELECT orderkey, linenumber, 'null_orderdate', loaded_at FROM flagged WHERE orderdate IS NULL
UNION ALL SELECT orderkey, linenumber, 'null_rate', loaded_at FROM flagged WHERE exchangerate IS NULL
UNION ALL SELECT orderkey, linenumber, 'zero_rate', loaded_at FROM flagged WHERE exchangerate = 0
UNION ALL SELECT orderkey, linenumber, 'unknown_product', loaded_at FROM flagged WHERE NOT known_product
UNION ALL SELECT orderkey, linenumber, 'unknown_customer', loaded_at FROM flagged
    WHERE customerkey IS NOT NULL AND NOT known_customer
UNION ALL SELECT orderkey, linenumber, 'late_arrival', loaded_at FROM flagged
    WHERE loaded_at > (CAST(orderdate AS TIMESTAMP) + INTERVAL 7 DAY) AT TIME ZONE 'UTC'
