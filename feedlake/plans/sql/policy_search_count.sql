-- Distinct policies matching combined filters, the age filter alone and the region filter alone.
WITH age_ok AS (
  SELECT p.id FROM policy_core p JOIN policy_eligibility e ON e.policy_id = p.id
  WHERE (e.age_min IS NULL OR e.age_min <= 29) AND (e.age_max IS NULL OR e.age_max >= 29)),
all_elig AS (
  SELECT p.id FROM policy_core p JOIN policy_eligibility e ON e.policy_id = p.id
  WHERE (e.age_min IS NULL OR e.age_min <= 29) AND (e.age_max IS NULL OR e.age_max >= 29)
    AND (e.marital_status IN ('ANY', 'UNKNOWN') OR e.marital_status IS NULL)
    AND (e.income_type IN ('ANY', 'TEXT', 'UNKNOWN')
         OR (e.income_type = 'RANGE' AND (e.income_min IS NULL OR e.income_min <= 0)
             AND (e.income_max IS NULL OR e.income_max >= 2000)))),
kw AS (SELECT l.policy_id AS id FROM policy_link l JOIN policy_code c ON c.id = l.value_id AND c.facet = 'keyword'
       WHERE l.facet = 'keyword' AND c.name IN ('청년', '월세지원')),
rg AS (SELECT l.policy_id AS id FROM policy_link l WHERE l.facet = 'region' AND l.value_id = 11001)
SELECT 'all' AS combo, CAST(count(DISTINCT id) AS BIGINT) AS matches FROM all_elig
  WHERE id IN (SELECT id FROM kw) AND id IN (SELECT id FROM rg)
UNION ALL SELECT 'age', CAST(count(DISTINCT id) AS BIGINT) FROM age_ok
UNION ALL SELECT 'region', CAST(count(DISTINCT id) AS BIGINT) FROM policy_core WHERE id IN (SELECT id FROM rg)
