-- 'parent - child' path of each distinct policy category link.
WITH pairs AS (SELECT DISTINCT policy_id, value_id AS category_id FROM policy_link WHERE facet = 'category')
SELECT p.policy_id, p.category_id,
  CASE WHEN par.name IS NOT NULL AND ch.name IS NOT NULL THEN par.name || ' - ' || ch.name
       ELSE COALESCE(par.name, ch.name) END AS path,
  CASE WHEN p.category_id = min(p.category_id) OVER (PARTITION BY p.policy_id) THEN 'yes' ELSE 'no' END AS first_path
FROM pairs p LEFT JOIN category ch ON ch.id = p.category_id LEFT JOIN category par ON par.id = ch.parent_id
