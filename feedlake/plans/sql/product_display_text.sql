-- Display texts with placeholders and bank fallbacks.
WITH b AS (SELECT kor_co_nm, max(id) AS bank_id FROM bank GROUP BY kor_co_nm)
SELECT p.id,
  COALESCE(NULLIF(replace(p.join_way, ',', ', '), ''), '정보 없음') AS subscription_method,
  COALESCE(NULLIF(replace(p.spcl_cnd, chr(10), '<br>'), ''), '없음') AS special_conditions,
  COALESCE(NULLIF(replace(p.etc_note, chr(10), '<br>'), ''), '정보 없음') AS product_guide,
  COALESCE(NULLIF(p.join_member, ''), '정보 없음') AS target,
  COALESCE(bk.kor_co_nm, p.kor_co_nm) AS bank_name,
  COALESCE(bk.id, 0) AS bank_id,
  COALESCE(bk.image_url, '') AS image_url
FROM product p LEFT JOIN b ON b.kor_co_nm = p.kor_co_nm LEFT JOIN bank bk ON bk.id = b.bank_id
