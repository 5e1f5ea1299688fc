-- Every customer version with its validity interval (reference SQL for tests).
SELECT s.customerkey,
       CAST(dense_rank() OVER (PARTITION BY s.customerkey ORDER BY s.updated_at) AS INTEGER) AS version,
       s.givenname, s.surname, s.city, s.state, s.countryfull,
       s.updated_at AS valid_from,
       (SELECT min(t.updated_at) FROM shoppers t WHERE t.customerkey = s.customerkey AND t.updated_at > s.updated_at)
           AS valid_to,
       s.updated_at = max(s.updated_at) OVER (PARTITION BY s.customerkey) AS is_current
FROM shoppers s
