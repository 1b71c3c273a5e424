-- Most frequent parent category per policy; ties to the lowest name, NULL loses.
WITH c AS (
  SELECT l.policy_id, par.name AS parent_name, count(*) AS n
  FROM policy_link l JOIN category ch ON ch.id = l.value_id
  LEFT JOIN category par ON par.id = ch.parent_id
  WHERE l.facet = 'category' AND l.policy_id IN (SELECT id FROM policy_core)
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY n DESC, parent_name ASC NULLS LAST) AS rn FROM c)
SELECT policy_id AS id, parent_name AS category_large FROM r WHERE rn = 1
