-- Count and SHA-256 of each current version's current options in canonical order.
WITH o AS (
  SELECT product_id, save_trm, intr_rate_type, rsrv_type, intr_rate, intr_rate2,
    COALESCE(save_trm, -1) || '|' || COALESCE(intr_rate_type, '') || '|' || COALESCE(rsrv_type, '') || '|'
      || COALESCE(regexp_replace(CAST(intr_rate AS VARCHAR), '^(-?)0\.', '\1.'), '') || '|'
      || COALESCE(regexp_replace(CAST(intr_rate2 AS VARCHAR), '^(-?)0\.', '\1.'), '') AS piece
  FROM product_option WHERE is_current),
f AS (
  SELECT product_id, count(*) AS n,
    sha256(string_agg(piece, ';' ORDER BY save_trm ASC NULLS LAST, intr_rate_type ASC NULLS LAST,
                      rsrv_type ASC NULLS LAST, intr_rate ASC NULLS LAST, intr_rate2 ASC NULLS LAST)) AS h
  FROM o GROUP BY product_id)
SELECT p.id AS product_id, CAST(COALESCE(f.n, 0) AS BIGINT) AS options_count, f.h AS options_set_hash
FROM product p LEFT JOIN f ON f.product_id = p.id WHERE p.is_current
