-- Purchases of customers back after over a year, and which of them repeat a subcategory.
WITH dates AS (
  SELECT DISTINCT customerkey, orderdate FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
), names AS (
  SELECT DISTINCT l.customerkey, l.orderdate, p.subcategoryname
  FROM order_lines l JOIN products p USING (productkey)
  WHERE l.customerkey IS NOT NULL AND l.orderdate IS NOT NULL AND p.subcategoryname IS NOT NULL
), winbacks AS (
  SELECT n.*, (SELECT max(e.orderdate) FROM names e
               WHERE e.customerkey = n.customerkey AND e.subcategoryname = n.subcategoryname AND e.orderdate < n.orderdate) AS earlier
  FROM names n
  WHERE n.orderdate - (SELECT max(d.orderdate) FROM dates d WHERE d.customerkey = n.customerkey AND d.orderdate < n.orderdate) > 365
)
SELECT subcategoryname, count(*) AS winback_purchases, count(earlier) AS replacements,
       floor((20000 * count(earlier) + count(*)) / (2 * count(*))) / 100 AS replacement_pct,
       median(orderdate - earlier) AS median_cycle_days
FROM winbacks
GROUP BY subcategoryname
ORDER BY subcategoryname
