-- Distinct linked names of each facet per policy.
WITH names AS (
  SELECT 'region' AS facet, id AS value_id, CAST(id AS VARCHAR) AS name FROM district
  UNION ALL SELECT 'category', id, name FROM category
  UNION ALL SELECT facet, id, name FROM policy_code),
linked AS (
  SELECT l.policy_id, l.facet, n.name FROM policy_link l JOIN names n ON n.facet = l.facet AND n.value_id = l.value_id),
agg AS (
  SELECT policy_id, facet, string_agg(DISTINCT name, ', ' ORDER BY name) AS txt FROM linked GROUP BY ALL)
SELECT p.id,
  COALESCE(max(CASE WHEN a.facet = 'region' THEN a.txt END), '') AS regions,
  COALESCE(max(CASE WHEN a.facet = 'keyword' THEN a.txt END), '') AS keywords,
  COALESCE(max(CASE WHEN a.facet = 'category' THEN a.txt END), '') AS categories,
  COALESCE(max(CASE WHEN a.facet = 'education' THEN a.txt END), '') AS education,
  COALESCE(max(CASE WHEN a.facet = 'major' THEN a.txt END), '') AS major,
  COALESCE(max(CASE WHEN a.facet = 'job_status' THEN a.txt END), '') AS job_status,
  COALESCE(max(CASE WHEN a.facet = 'specialization' THEN a.txt END), '') AS specialization
FROM policy_core p LEFT JOIN agg a ON a.policy_id = p.id
GROUP BY p.id
