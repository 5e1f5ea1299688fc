WITH known AS (
    SELECT customerkey, orderdate, MIN(loaded_at) AS arrived
    FROM order_lines
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
    GROUP BY customerkey, orderdate
), first_arrival AS (
    SELECT customerkey, orderdate AS first_purchase_date,
           GREATEST(orderdate + 270, CAST(arrived AS DATE)) AS alert_date
    FROM known
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customerkey ORDER BY arrived, orderdate) = 1
)
SELECT customerkey, first_purchase_date, alert_date
FROM first_arrival f
WHERE alert_date < (SELECT CAST(MAX(loaded_at) AS DATE) FROM order_lines)
  AND NOT EXISTS (
    SELECT 1 FROM known k
    WHERE k.customerkey = f.customerkey AND k.orderdate <> f.first_purchase_date
      AND CAST(k.arrived AS DATE) <= f.alert_date)
