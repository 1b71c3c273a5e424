-- Distinct versions matching each combined filter case.
SELECT 'saving_12' AS "case", CAST(count(DISTINCT p.id) AS BIGINT) AS matches FROM product p
  WHERE p.product_type = 'SAVING' AND EXISTS (SELECT 1 FROM product_option o WHERE o.product_id = p.id AND o.save_trm >= 12)
UNION ALL
SELECT 'salary', CAST(count(DISTINCT p.id) AS BIGINT) FROM product p JOIN product_flag f ON f.product_id = p.id
  WHERE f.is_salary_linked
UNION ALL
SELECT 'current_deposit', CAST(count(DISTINCT p.id) AS BIGINT) FROM product p
  WHERE p.is_current AND p.product_type = 'DEPOSIT'
