-- Per arrival day (UTC date of loaded_at), over every arriving row: lines, lines more than
-- three days after their order date, lines without an order date, and the longest delay
-- (reference SQL for tests).
WITH delays AS (
    SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, orderdate,
           CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - orderdate AS INTEGER) AS delay_days
    FROM order_lines
)
SELECT arrival_date,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE delay_days > 3) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE orderdate IS NULL) AS BIGINT) AS undated_lines,
       max(delay_days) AS max_delay_days
FROM delays
GROUP BY arrival_date
