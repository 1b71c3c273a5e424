-- Lowest and highest usable rate (not NULL, not 0) over both rates of each version's options.
SELECT p.id AS product_id,
  CAST(min(least(NULLIF(o.intr_rate, 0), NULLIF(o.intr_rate2, 0))) AS DOUBLE) AS min_rate,
  CAST(max(greatest(NULLIF(o.intr_rate, 0), NULLIF(o.intr_rate2, 0))) AS DOUBLE) AS max_rate
FROM product p LEFT JOIN product_option o ON o.product_id = p.id
GROUP BY p.id
