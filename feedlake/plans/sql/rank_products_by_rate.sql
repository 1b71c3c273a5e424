-- Every version ranked by best rate including bonus, and by base minimum, in pages of ten.
WITH r AS (
  SELECT p.id, min(least(NULLIF(o.intr_rate, 0), NULLIF(o.intr_rate2, 0))) AS lo,
    max(greatest(NULLIF(o.intr_rate, 0), NULLIF(o.intr_rate2, 0))) AS hi
  FROM product p LEFT JOIN product_option o ON o.product_id = p.id GROUP BY p.id),
k AS (
  SELECT 'include_bonus' AS sort, id, row_number() OVER (ORDER BY hi DESC NULLS LAST, id) AS position FROM r
  UNION ALL
  SELECT 'base', id, row_number() OVER (ORDER BY lo DESC NULLS LAST, id) FROM r)
SELECT sort, id, CAST(position AS BIGINT) AS position, CAST((position - 1) // 10 + 1 AS BIGINT) AS page FROM k
