-- Active rows of each flat policy dimension, numbered by id.
SELECT facet, id, code, name, CAST(row_number() OVER (PARTITION BY facet ORDER BY id) AS INTEGER) AS position
FROM policy_code WHERE is_active
