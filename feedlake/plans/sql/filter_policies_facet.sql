-- Policies linked to given keywords, child categories, specializations or districts.
SELECT DISTINCT 'keyword' AS facet, l.policy_id AS id FROM policy_link l
  JOIN policy_code c ON c.id = l.value_id AND c.facet = 'keyword'
  WHERE l.facet = 'keyword' AND c.name IN ('청년', '대출') AND l.policy_id IN (SELECT id FROM policy_core)
UNION ALL
SELECT DISTINCT 'category', l.policy_id FROM policy_link l
  JOIN category c ON c.id = l.value_id AND c.parent_id IS NOT NULL
  WHERE l.facet = 'category' AND c.name IN ('취업', '창업') AND l.policy_id IN (SELECT id FROM policy_core)
UNION ALL
SELECT DISTINCT 'specialization', l.policy_id FROM policy_link l
  JOIN policy_code c ON c.id = l.value_id AND c.facet = 'specialization'
  WHERE l.facet = 'specialization' AND c.name IN ('여성', '중소기업') AND l.policy_id IN (SELECT id FROM policy_core)
UNION ALL
SELECT DISTINCT 'region', l.policy_id FROM policy_link l
  WHERE l.facet = 'region' AND l.value_id IN (11001, 12003) AND l.policy_id IN (SELECT id FROM policy_core)
