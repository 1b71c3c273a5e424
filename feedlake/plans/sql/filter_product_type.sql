-- Product versions passing each product type alias.
WITH v(value, t) AS (VALUES ('1', 'DEPOSIT'), (' 예금 ', 'DEPOSIT'), ('Deposits', 'DEPOSIT'), ('2', 'SAVING'),
                            ('적금', 'SAVING'), ('saving', 'SAVING'), ('all', NULL), ('x', NULL))
SELECT v.value, p.id FROM v JOIN product p ON v.t IS NULL OR p.product_type = v.t
