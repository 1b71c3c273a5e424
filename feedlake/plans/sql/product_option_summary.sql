-- Term range text and greatest rate-type / reserve-type names per product version.
SELECT p.id AS product_id,
  CASE WHEN min(NULLIF(o.save_trm, 0)) IS NULL THEN '정보 없음'
       WHEN min(NULLIF(o.save_trm, 0)) = max(NULLIF(o.save_trm, 0)) THEN min(NULLIF(o.save_trm, 0)) || '개월'
       ELSE min(NULLIF(o.save_trm, 0)) || ' ~ ' || max(NULLIF(o.save_trm, 0)) || '개월' END AS period,
  max(o.intr_rate_type_nm) AS rate_type_name, max(o.rsrv_type_nm) AS rsrv_type_name
FROM product p LEFT JOIN product_option o ON o.product_id = p.id
GROUP BY p.id
