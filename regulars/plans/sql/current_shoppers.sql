-- The latest version of every customer (reference SQL for tests).
SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customerkey
        ORDER BY updated_at DESC, givenname ASC NULLS LAST, surname ASC NULLS LAST, city ASC NULLS LAST) AS r
    FROM shoppers)
WHERE r = 1
