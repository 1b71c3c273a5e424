-- Versions with all chosen bonus conditions and any chosen product type.
SELECT 'conditions' AS "case", p.id FROM product p JOIN product_flag f ON f.product_id = p.id
  WHERE f.is_salary_linked AND f.is_card_usage
UNION ALL
SELECT 'types', p.id FROM product p JOIN product_flag f ON f.product_id = p.id
  WHERE f.is_flexible_saving OR f.is_youth_saving
UNION ALL
SELECT 'both', p.id FROM product p JOIN product_flag f ON f.product_id = p.id
  WHERE f.is_salary_linked AND f.is_card_usage AND (f.is_flexible_saving OR f.is_youth_saving)
UNION ALL
SELECT 'unknown', p.id FROM product p
