-- Each line's exchange rate against the daily USD rate of its currency (reference SQL for tests).
WITH lines AS (
    SELECT orderdate, exchangerate, upper(trim(currencycode)) AS cur
    FROM order_lines WHERE orderdate IS NOT NULL AND exchangerate IS NOT NULL
),
matched AS (
    SELECT l.*, r.exchange AS ref, abs(l.exchangerate - r.exchange) / r.exchange AS rel
    FROM lines l LEFT JOIN currency_rates r
      ON r.ratedate = l.orderdate AND r.fromcurrency = 'USD' AND r.tocurrency = l.cur
)
SELECT cur AS currency, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS missing_rate,
       CAST(count(*) FILTER (WHERE rel > 0.0001) AS BIGINT) AS mismatched,
       max(rel) AS max_rel_diff
FROM matched GROUP BY cur
