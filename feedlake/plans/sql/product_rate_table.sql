-- Rate table rows: term label and rate texts, in term order (NULL last) then option id.
WITH t AS (
  SELECT o.*, CAST(o.intr_rate AS VARCHAR) AS r1, CAST(o.intr_rate2 AS VARCHAR) AS r2
  FROM product_option o WHERE o.product_id IN (SELECT id FROM product))
SELECT product_id,
  CAST(row_number() OVER (PARTITION BY product_id ORDER BY save_trm ASC NULLS LAST, id) AS INTEGER) AS position,
  CASE WHEN save_trm IS NULL OR save_trm = 0 THEN '정보없음' ELSE save_trm || '개월' END AS period,
  COALESCE(regexp_replace(regexp_replace(r1, '0+$', ''), '\.$', '.0'), '-') AS base_rate,
  COALESCE(regexp_replace(regexp_replace(r2, '0+$', ''), '\.$', '.0'), '-') AS bonus_rate
FROM t
