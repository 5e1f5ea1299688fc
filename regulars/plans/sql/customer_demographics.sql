-- Display details of every buyer (reference SQL for tests).
WITH buyers AS (SELECT DISTINCT customerkey FROM order_lines WHERE customerkey IS NOT NULL),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customerkey
            ORDER BY updated_at DESC, givenname ASC NULLS LAST, surname ASC NULLS LAST) AS r
        FROM shoppers) WHERE r = 1
)
SELECT b.customerkey,
       coalesce(trim(s.givenname, ' '), '') || ' ' || coalesce(trim(s.surname, ' '), '') AS full_name,
       s.age,
       s.countryfull,
       s.customerkey IS NOT NULL AS has_record
FROM buyers b LEFT JOIN latest s ON s.customerkey = b.customerkey
