-- Purchase dates numbered over all history with the gap since the previous one (reference SQL for tests).
WITH days AS (
    SELECT customerkey, orderdate, count(*) AS n
    FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
    GROUP BY customerkey, orderdate
)
SELECT customerkey, orderdate,
       CAST(row_number() OVER (PARTITION BY customerkey ORDER BY orderdate) AS INTEGER) AS order_number,
       CAST(orderdate - lag(orderdate) OVER (PARTITION BY customerkey ORDER BY orderdate) AS INTEGER)
           AS days_since_previous,
       CAST(n AS BIGINT) AS line_count
FROM days
