-- Sorted keyword names and region full names per policy, duplicates kept.
WITH kw AS (
  SELECT l.policy_id, list_sort(list(c.name)) AS keywords
  FROM policy_link l JOIN policy_code c ON c.id = l.value_id AND c.facet = 'keyword'
  WHERE l.facet = 'keyword' GROUP BY l.policy_id),
rg AS (
  SELECT l.policy_id, array_to_string(list_sort(list(d.full_name)), ', ') AS regions
  FROM policy_link l JOIN district d ON d.id = l.value_id
  WHERE l.facet = 'region' GROUP BY l.policy_id)
SELECT p.id, COALESCE(kw.keywords, []::VARCHAR[]) AS keywords, rg.regions
FROM policy_core p LEFT JOIN kw ON kw.policy_id = p.id LEFT JOIN rg ON rg.policy_id = p.id
