-- Numbered active children of every node of the district and category trees.
WITH n AS (
  SELECT 'district' AS tree, id, CASE WHEN parent_id = 2 THEN 0 ELSE parent_id END AS parent_key, name
  FROM district WHERE is_active AND id <> 2
  UNION ALL
  SELECT 'category', id, COALESCE(parent_id, 0), name FROM category WHERE is_active)
SELECT tree, id, CAST(parent_key AS BIGINT) AS parent_key, name,
  CAST(row_number() OVER (PARTITION BY tree, parent_key ORDER BY id) AS INTEGER) AS no,
  CAST(count(*) OVER (PARTITION BY tree, parent_key) AS INTEGER) AS siblings
FROM n
