-- Versions with an option of at least 12 months, with the rate range over those options.
SELECT p.id,
  CAST(min(least(NULLIF(o.intr_rate, 0), NULLIF(o.intr_rate2, 0))) AS DOUBLE) AS min_rate,
  CAST(max(greatest(NULLIF(o.intr_rate, 0), NULLIF(o.intr_rate2, 0))) AS DOUBLE) AS max_rate
FROM product p JOIN product_option o ON o.product_id = p.id AND o.save_trm >= 12
GROUP BY p.id
