-- One listing row per product version: bank, option and channel counts, rate range, flag presence.
WITH b AS (SELECT kor_co_nm, max(id) AS bank_id FROM bank GROUP BY kor_co_nm),
o AS (SELECT product_id, count(*) AS options,
        min(least(NULLIF(intr_rate, 0), NULLIF(intr_rate2, 0))) AS lo,
        max(greatest(NULLIF(intr_rate, 0), NULLIF(intr_rate2, 0))) AS hi
      FROM product_option GROUP BY product_id),
ch AS (SELECT p.id, count(DISTINCT trim(t.tok)) AS channels
       FROM product p, unnest(string_split(p.join_way, ',')) t(tok)
       WHERE trim(t.tok) <> '' GROUP BY p.id)
SELECT p.id AS product_id, b.bank_id, bk.nickname AS bank_nickname,
  CAST(COALESCE(o.options, 0) AS BIGINT) AS options, CAST(COALESCE(ch.channels, 0) AS BIGINT) AS channels,
  CAST(o.lo AS DOUBLE) AS min_rate, CAST(o.hi AS DOUBLE) AS max_rate,
  EXISTS (SELECT 1 FROM product_flag f WHERE f.product_id = p.id) AS has_flags
FROM product p
LEFT JOIN b ON b.kor_co_nm = p.kor_co_nm
LEFT JOIN bank bk ON bk.id = b.bank_id
LEFT JOIN o ON o.product_id = p.id
LEFT JOIN ch ON ch.id = p.id
