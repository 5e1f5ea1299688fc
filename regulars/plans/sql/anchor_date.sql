-- The latest order date and the default cohort gate (reference SQL for tests).
SELECT a AS anchor_date,
       CAST(a - INTERVAL 24 MONTH AS DATE) AS gate_start,
       CAST(a - INTERVAL 12 MONTH AS DATE) AS gate_end
FROM (SELECT max(orderdate) AS a FROM order_lines)
